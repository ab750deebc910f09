-- Airings, airtime, TVR and reach per league of the match report.
SELECT league, count(*) AS nn, sum(dur_s) / 86400.0 AS total_time, coalesce(sum(tvr), 0) AS cul_tvr, coalesce(sum(rch), 0) AS cul_rch FROM ({report_measures}) GROUP BY league
