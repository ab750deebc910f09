-- Boundary rows of season airings linked into chains of programmes cut at 26:00:00 (one row per distinct boundary row).
WITH RECURSIVE season AS (
    SELECT * FROM ({clean_programme_export})
    WHERE regexp_matches(title, '2024/2025|24/25|24-25')
),
b AS (
    SELECT *,
           min(row_no) OVER (PARTITION BY file, league, market, title, description, channel, date,
                                          weekday, start, dur, "end", metrics) AS rep_row_no
    FROM season
    WHERE coalesce("end" = '26:00:00' OR start = '02:00:00', false)
),
d AS (
    SELECT *,
           CASE WHEN regexp_full_match(start, '[0-9]+:[0-9]+:[0-9]+') THEN
               split_part(start, ':', 1)::INT * 3600 + split_part(start, ':', 2)::INT * 60
               + split_part(start, ':', 3)::INT END AS start_s,
           CASE WHEN regexp_full_match(dur, '[0-9]+:[0-9]+:[0-9]+') THEN
               split_part(dur, ':', 1)::INT * 3600 + split_part(dur, ':', 2)::INT * 60
               + split_part(dur, ':', 3)::INT END AS dur_s
    FROM b WHERE row_no = rep_row_no
),
e AS (
    SELECT *, 'first' AS side, date AS night FROM d WHERE "end" = '26:00:00'
    UNION ALL
    SELECT *, 'second' AS side, date - 1 AS night FROM d WHERE start = '02:00:00'
),
n1 AS (
    SELECT *, row_number() OVER (PARTITION BY league, market, channel, title, night, description, side
                                 ORDER BY start_s, file, row_no) AS k1,
           least(count(*) FILTER (side = 'first') OVER g, count(*) FILTER (side = 'second') OVER g) AS m1
    FROM e WINDOW g AS (PARTITION BY league, market, channel, title, night, description)
),
n2 AS (
    SELECT *, row_number() OVER (PARTITION BY league, market, channel, title, night, k1 <= m1, side
                                 ORDER BY start_s, file, row_no) AS k2,
           least(count(*) FILTER (side = 'first') OVER g, count(*) FILTER (side = 'second') OVER g) AS m2
    FROM n1 WINDOW g AS (PARTITION BY league, market, channel, title, night, k1 <= m1)
),
links AS (
    SELECT s.file, s.row_no, f.file AS before_file, f.row_no AS before_row_no
    FROM n2 s JOIN n2 f
      ON f.side = 'first' AND s.side = 'second' AND f.league = s.league AND f.title = s.title
     AND f.night = s.night AND f.market IS NOT DISTINCT FROM s.market
     AND f.channel IS NOT DISTINCT FROM s.channel
     AND ((f.k1 <= f.m1 AND s.k1 <= s.m1 AND f.k1 = s.k1
           AND f.description IS NOT DISTINCT FROM s.description)
          OR (f.k1 > f.m1 AND s.k1 > s.m1 AND f.k2 = s.k2 AND f.k2 <= f.m2))
),
chains AS (
    SELECT file, row_no, file AS chain_file, row_no AS chain_row_no
    FROM d WHERE (file, row_no) NOT IN (SELECT (file, row_no) FROM links)
    UNION ALL
    SELECT l.file, l.row_no, c.chain_file, c.chain_row_no
    FROM chains c JOIN links l ON l.before_file = c.file AND l.before_row_no = c.row_no
)
SELECT d.*, c.chain_file, c.chain_row_no,
       row_number() OVER (PARTITION BY c.chain_file, c.chain_row_no ORDER BY date) AS chain_pos,
       count(*) OVER w AS chain_len,
       first_value(date) OVER w AS first_date,
       last_value("end") OVER w AS last_end,
       sum(dur_s) OVER w AS total_dur_s
FROM d JOIN chains c ON c.file = d.file AND c.row_no = d.row_no
WINDOW w AS (PARTITION BY c.chain_file, c.chain_row_no ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
