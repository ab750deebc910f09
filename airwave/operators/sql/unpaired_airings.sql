-- Season airings that are neither halves of a cut programme nor exact repeats of one.
WITH season AS (
    SELECT * FROM ({clean_programme_export})
    WHERE regexp_matches(title, '2024/2025|24/25|24-25')
),
b AS (
    SELECT file, row_no,
           min(row_no) OVER (PARTITION BY file, league, market, title, description, channel, date,
                                          weekday, start, dur, "end", metrics) AS rep_row_no
    FROM season
    WHERE coalesce("end" = '26:00:00' OR start = '02:00:00', false)
),
members AS (SELECT file, row_no FROM ({day_span_chains}) WHERE chain_len > 1),
absorbed AS (
    SELECT b.file, b.row_no FROM b JOIN members m ON m.file = b.file AND m.row_no = b.rep_row_no
)
SELECT s.file, s.row_no FROM season s
WHERE NOT EXISTS (SELECT 1 FROM absorbed a WHERE a.file = s.file AND a.row_no = s.row_no)
