-- Magazine log without episode rows whose block holds no GER segment.
WITH b AS (
    SELECT row_no, league,
           count(*) FILTER (WHERE league = 'Total Soccer') OVER (ORDER BY row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block
    FROM magazine_log
),
covered AS (SELECT block FROM b WHERE league = 'GER' GROUP BY block)
SELECT row_no, league FROM b
WHERE league IS DISTINCT FROM 'Total Soccer' OR block IN (SELECT block FROM covered)
