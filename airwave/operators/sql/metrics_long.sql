-- One row per cleaned airing, target and metric.
SELECT file, row_no, league, m.target, m.name AS metric, m.value
FROM (SELECT file, row_no, league, unnest(metrics) AS m FROM ({clean_programme_export}))
