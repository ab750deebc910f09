-- Crosstab-export (交互分析) grids as span-key rows with re-measured metrics.
WITH sheet AS (
    SELECT file, row_no, cells FROM export_grid WHERE sheet = '交互分析'
),
heads AS (
    SELECT file,
           any_value(cells) FILTER (WHERE row_no = 2) AS targets,
           any_value(cells) FILTER (WHERE row_no = 3) AS header
    FROM sheet WHERE row_no IN (2, 3) GROUP BY file
),
cols AS (
    SELECT file, i - 1 AS pos, header[i] AS name, targets[i] AS mark
    FROM (SELECT file, header, targets, generate_subscripts(header, 1) AS i FROM heads)
),
names AS (
    SELECT file, pos, name,
           last_value(mark IGNORE NULLS) OVER (PARTITION BY file ORDER BY pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS target
    FROM cols
),
filled AS (
    SELECT file, row_no, cells,
           last_value(cells[1] IGNORE NULLS) OVER (PARTITION BY file ORDER BY row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS raw_market
    FROM sheet WHERE row_no > 3
),
kept AS (
    SELECT file, row_no, cells, split_part(raw_market, '(', 1) AS head
    FROM filled
    WHERE cells[2] IS NOT NULL AND cells[2] IS DISTINCT FROM '摘要' AND raw_market IS DISTINCT FROM 'DUMMY'
),
home AS (
    SELECT file, row_no, cells, left(head, 1) || lower(substr(head, 2)) AS market FROM kept
),
rows AS (
    SELECT * FROM home
    WHERE coalesce(contains(cells[2], market)
                   OR (market = 'National' AND contains(cells[2], 'CCTV'))
                   OR (market = 'Fujian' AND contains(cells[2], 'FJ')), false)
),
metric AS (
    SELECT r.file, r.row_no,
           list({'target': n.target, 'name': n.name,
                 'value': CASE WHEN r.cells[n.pos + 1] = '.' THEN 0::DECIMAL(18, 6)
                               ELSE TRY_CAST(r.cells[n.pos + 1] AS DECIMAL(18, 6)) END}
                ORDER BY n.pos) AS metrics
    FROM rows r JOIN names n ON n.file = r.file AND n.pos >= 3
    GROUP BY r.file, r.row_no
)
SELECT r.file, r.row_no,
       CASE WHEN starts_with(r.file, 'EPL_') THEN 'EPL' WHEN starts_with(r.file, 'ESP_') THEN 'La Liga'
            WHEN starts_with(r.file, 'GER_') THEN 'Bundesliga' WHEN starts_with(r.file, 'FRA_') THEN 'Ligue 1'
       END AS league,
       r.market, r.cells[2] AS span_key,
       coalesce(m.metrics, []) AS metrics
FROM rows r LEFT JOIN metric m ON m.file = r.file AND m.row_no = r.row_no
