-- The four measures by league, Live or Delay, and channel, with their display order.
WITH a AS (SELECT league, air_type, channel, count(*) AS nn, sum(dur_s) / 86400.0 AS total_time, coalesce(sum(tvr), 0) AS cul_tvr, coalesce(sum(rch), 0) AS cul_rch FROM ({kept_measures}) GROUP BY league, air_type, channel)
SELECT *,
       row_number() OVER (ORDER BY coalesce(list_position(['EPL', 'Ligue 1', 'Bundesliga', 'La Liga', 'Serie A'], league), 6),
                                   league, CASE WHEN air_type = 'Live' THEN 0 ELSE 1 END, cul_tvr DESC,
                                   channel ASC NULLS LAST)::INT AS ord
FROM a
