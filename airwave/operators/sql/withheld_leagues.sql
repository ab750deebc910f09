-- Leagues with at least one rejected airing and their reject counts.
SELECT league, count(*) AS n_rejects FROM ({match_rejects}) GROUP BY league
