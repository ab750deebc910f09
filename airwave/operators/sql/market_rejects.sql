-- Export rows dropped because their channel text names another market, per file and market.
WITH filled AS (
    SELECT file, sheet, row_no, cells,
           last_value(cells[1] IGNORE NULLS) OVER (PARTITION BY file, sheet ORDER BY row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS raw_market
    FROM export_grid
    WHERE (sheet = '节目' AND row_no > 2) OR (sheet = '交互分析' AND row_no > 3)
       OR (sheet = '载体' AND row_no > 2)
),
kept AS (
    SELECT file, sheet, split_part(raw_market, '(', 1) AS head,
           CASE sheet WHEN '节目' THEN cells[4] ELSE cells[2] END AS text
    FROM filled
    WHERE cells[2] IS DISTINCT FROM '摘要' AND raw_market IS DISTINCT FROM 'DUMMY'
      AND NOT (sheet = '交互分析' AND cells[2] IS NULL)
),
marked AS (
    SELECT file, sheet, text, left(head, 1) || lower(substr(head, 2)) AS market FROM kept
)
SELECT file, market, count(*) AS n
FROM marked
WHERE NOT coalesce(contains(text, market)
                   OR (market = 'National' AND (contains(text, 'CCTV')
                                                OR (sheet = '载体' AND contains(text, 'Qinghai'))))
                   OR (market = 'Fujian' AND contains(text, 'FJ')), false)
GROUP BY file, market
