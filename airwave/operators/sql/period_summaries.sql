-- Subset summaries for the update period 2024-10-21 to 2024-10-27 and the season from 2024-08-16 to 2024-10-27.
WITH r AS (SELECT * FROM ({report_measures})),
p AS (
    SELECT 'update' AS period, * FROM r WHERE date BETWEEN DATE '2024-10-21' AND DATE '2024-10-27'
    UNION ALL
    SELECT 'overall' AS period, * FROM r WHERE date BETWEEN DATE '2024-08-16' AND DATE '2024-10-27'
)
SELECT period, league AS label, count(*) AS nn, sum(dur_s) / 86400.0 AS total_time, coalesce(sum(tvr), 0) AS cul_tvr, coalesce(sum(rch), 0) AS cul_rch FROM p GROUP BY period, league
UNION ALL
SELECT period, 'Bundesliga only CCTVs' AS label, count(*) AS nn, sum(dur_s) / 86400.0 AS total_time, coalesce(sum(tvr), 0) AS cul_tvr, coalesce(sum(rch), 0) AS cul_rch FROM p
WHERE league = 'Bundesliga' AND contains(channel, 'CCTV') GROUP BY period
