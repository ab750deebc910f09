-- The four measures per league and for Bundesliga airings on CCTV channels.
SELECT league AS label, count(*) AS nn, sum(dur_s) / 86400.0 AS total_time, coalesce(sum(tvr), 0) AS cul_tvr, coalesce(sum(rch), 0) AS cul_rch FROM ({report_measures}) GROUP BY league
UNION ALL
SELECT 'Bundesliga only CCTVs' AS label, count(*) AS nn, sum(dur_s) / 86400.0 AS total_time, coalesce(sum(tvr), 0) AS cul_tvr, coalesce(sum(rch), 0) AS cul_rch FROM ({report_measures})
WHERE league = 'Bundesliga' AND contains(channel, 'CCTV')
HAVING count(*) > 0
