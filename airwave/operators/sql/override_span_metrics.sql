-- Each chain's re-measured metrics: the first crosstab row of its league and span key.
WITH heads AS (
    SELECT chain_file, chain_row_no, league, strftime(first_date, '%Y-%m-%d') || ' ' || channel AS span_key
    FROM ({day_span_chains}) WHERE chain_len > 1 AND chain_pos = 1
),
x AS (
    SELECT league, span_key, metrics,
           row_number() OVER (PARTITION BY league, span_key ORDER BY file, row_no) AS k
    FROM ({clean_crosstab_export})
)
SELECT h.chain_file, h.chain_row_no, h.span_key, x.metrics
FROM heads h LEFT JOIN x ON x.league = h.league AND x.span_key = h.span_key AND x.k = 1
