-- Season airings with each chain of cut halves stitched into one airing carrying re-measured metrics.
WITH season AS (
    SELECT * FROM ({clean_programme_export})
    WHERE regexp_matches(title, '2024/2025|24/25|24-25')
),
chains AS (SELECT * FROM ({day_span_chains})),
unpaired AS ({unpaired_airings}),
x AS (
    SELECT league, span_key, metrics,
           row_number() OVER (PARTITION BY league, span_key ORDER BY file, row_no) AS k
    FROM ({clean_crosstab_export})
)
SELECT s.file, s.row_no, s.league, s.market, s.title, s.description, s.channel, s.date, s.start,
       s."end", s.dur, false AS is_stitched, s.metrics
FROM season s JOIN unpaired u ON u.file = s.file AND u.row_no = s.row_no
UNION ALL
SELECT c.file, c.row_no, c.league, c.market, c.title, c.description, c.channel, c.date, c.start,
       c.last_end AS "end",
       CASE WHEN c.total_dur_s IS NOT NULL THEN
           lpad((c.total_dur_s // 3600)::VARCHAR, 2, '0') || ':' || lpad(((c.total_dur_s // 60) % 60)::VARCHAR, 2, '0')
           || ':' || lpad((c.total_dur_s % 60)::VARCHAR, 2, '0') END AS dur,
       true AS is_stitched, x.metrics
FROM chains c
LEFT JOIN x ON x.league = c.league AND x.span_key = strftime(c.date, '%Y-%m-%d') || ' ' || c.channel AND x.k = 1
WHERE c.chain_len > 1 AND c.chain_pos = 1
