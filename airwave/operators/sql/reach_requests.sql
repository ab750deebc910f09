-- Request lines for every Ligue 1 airing dated 2024-08-16 to 2024-10-31, one per broadcast day it touches.
WITH a AS (
    SELECT r.channel, r.start_ts, r.end_ts, c.code,
           (r.start_ts - INTERVAL 2 HOUR)::DATE AS first_day,
           greatest((r.start_ts - INTERVAL 2 HOUR)::DATE, (r.end_ts - INTERVAL 7201 SECOND)::DATE) AS last_day
    FROM ({match_report}) r JOIN channel_codes c ON c.channel = r.channel
    WHERE r.league = 'Ligue 1' AND r.date BETWEEN DATE '2024-08-16' AND DATE '2024-10-31'
),
k AS (
    SELECT *, date_diff('second', first_day::TIMESTAMP, start_ts) AS key_s FROM a
),
p AS (
    SELECT *, unnest(range(0, date_diff('day', first_day, last_day) + 1)) AS i FROM k
),
s AS (
    SELECT *, first_day + i::INT AS bdate,
           CASE WHEN i = 0 THEN date_diff('second', (first_day + i::INT)::TIMESTAMP, start_ts) ELSE 7200 END AS ps,
           CASE WHEN first_day + i::INT = last_day THEN date_diff('second', (first_day + i::INT)::TIMESTAMP, end_ts)
                ELSE 93599 END AS pe
    FROM p
)
SELECT DISTINCT
       strftime(bdate, '%Y%m%d') || ' ' || lpad(code::VARCHAR, 4, '0') || ' '
       || lpad((ps // 3600)::VARCHAR, 2, '0') || lpad(((ps // 60) % 60)::VARCHAR, 2, '0') || lpad((ps % 60)::VARCHAR, 2, '0')
       || ' '
       || CASE WHEN pe = 93600 THEN '255959'
               ELSE lpad((pe // 3600)::VARCHAR, 2, '0') || lpad(((pe // 60) % 60)::VARCHAR, 2, '0')
                    || lpad((pe % 60)::VARCHAR, 2, '0') END
       || ' ' || channel || ' ' || strftime(first_day, '%Y-%m-%d') || ' '
       || lpad((key_s // 3600)::VARCHAR, 2, '0') || ':' || lpad(((key_s // 60) % 60)::VARCHAR, 2, '0') || ':'
       || lpad((key_s % 60)::VARCHAR, 2, '0') AS line
FROM s
