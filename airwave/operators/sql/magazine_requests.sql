-- Request lines for magazine episodes and segments dated 2024-10-02 to 2024-10-31.
WITH rows AS (
    SELECT m.date, m.start, m."end", c.code
    FROM magazine_log m JOIN channel_codes c ON c.channel = 'CCTV Sports Plus'
    WHERE m.league IS NOT NULL AND trim(m.league) <> ''
      AND m.date > DATE '2024-10-01' AND m.date <= DATE '2024-10-31'
),
s AS (
    SELECT *,
           split_part(start, ':', 1)::INT * 3600 + split_part(start, ':', 2)::INT * 60
               + split_part(start, ':', 3)::INT AS start_s,
           split_part("end", ':', 1)::INT * 3600 + split_part("end", ':', 2)::INT * 60
               + split_part("end", ':', 3)::INT AS end_s
    FROM rows
)
SELECT DISTINCT
       strftime(date, '%Y%m%d') || ' ' || lpad(code::VARCHAR, 4, '0') || ' '
           || replace(start, ':', '') || ' ' || replace("end", ':', '') || ' '
           || 'CCTV Sports Plus ' || strftime(date, '%Y-%m-%d') || ' ' || start AS line,
       ((CASE WHEN end_s < 7500 THEN end_s + 86400 ELSE end_s END)
        - (CASE WHEN start_s < 7500 THEN start_s + 86400 ELSE start_s END))::INT AS dur_s
FROM s
