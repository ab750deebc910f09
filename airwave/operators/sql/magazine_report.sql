-- Each of GER, ESP and EPL with its magazine segments and every episode of 2024-10-02 to 2024-10-31, rated.
WITH rows AS (
    SELECT c.code, m.*
    FROM magazine_log m, (SELECT unnest(['GER', 'ESP', 'EPL']) AS code) c
    WHERE m.league IS NOT NULL AND trim(m.league) <> ''
      AND m.date > DATE '2024-10-01' AND m.date <= DATE '2024-10-31'
      AND (m.league = c.code OR m.league = 'Total Soccer')
),
s AS (
    SELECT *, 'CCTV Sports Plus ' || strftime(date, '%Y-%m-%d') || ' ' || start AS slot_key,
           split_part(start, ':', 1)::INT * 3600 + split_part(start, ':', 2)::INT * 60
               + split_part(start, ':', 3)::INT AS start_s,
           split_part("end", ':', 1)::INT * 3600 + split_part("end", ':', 2)::INT * 60
               + split_part("end", ':', 3)::INT AS end_s
    FROM rows
),
x AS (
    SELECT slot_key, metrics, row_number() OVER (PARTITION BY slot_key ORDER BY file, row_no) AS k
    FROM ({clean_slot_export})
)
SELECT s.code AS league, s.row_no, s.date, s.start, s."end",
       ((CASE WHEN end_s < 7500 THEN end_s + 86400 ELSE end_s END)
        - (CASE WHEN start_s < 7500 THEN start_s + 86400 ELSE start_s END))::INT AS dur_s,
       s.title, d.title_eng, 'CCTV Sports Plus' AS channel, x.metrics
FROM s
LEFT JOIN x ON x.slot_key = s.slot_key AND x.k = 1
LEFT JOIN title_dictionary d ON d.title = s.title
