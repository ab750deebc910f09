-- The league summary with a row of nulls for each expected league without airings.
SELECT coalesce(e.league, s.league) AS league, s.nn, s.total_time, s.cul_tvr, s.cul_rch
FROM (SELECT unnest(['EPL', 'La Liga', 'Bundesliga', 'Ligue 1', 'Serie A']) AS league) e
FULL OUTER JOIN ({league_summary}) s ON s.league = e.league
