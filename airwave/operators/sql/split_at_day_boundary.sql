-- Guide slots cut into one piece per broadcast day they touch.
WITH a AS (
    SELECT start_ts, end_ts, title, (start_ts - INTERVAL 2 HOUR)::DATE AS first_day,
           greatest((start_ts - INTERVAL 2 HOUR)::DATE, (end_ts - INTERVAL 7201 SECOND)::DATE) AS last_day
    FROM ({build_guide_slots})
),
p AS (SELECT *, unnest(range(0, date_diff('day', first_day, last_day) + 1)) AS i FROM a),
s AS (
    SELECT *, first_day + i::INT AS bdate,
           CASE WHEN i = 0 THEN date_diff('second', (first_day + i::INT)::TIMESTAMP, start_ts) ELSE 7200 END AS ps,
           CASE WHEN first_day + i::INT = last_day THEN date_diff('second', (first_day + i::INT)::TIMESTAMP, end_ts)
                ELSE 93599 END AS pe
    FROM p
)
SELECT start_ts, title, (i + 1)::INT AS piece, bdate,
       lpad((ps // 3600)::VARCHAR, 2, '0') || ':' || lpad(((ps // 60) % 60)::VARCHAR, 2, '0') || ':'
           || lpad((ps % 60)::VARCHAR, 2, '0') AS start_clock,
       lpad((pe // 3600)::VARCHAR, 2, '0') || ':' || lpad(((pe // 60) % 60)::VARCHAR, 2, '0') || ':'
           || lpad((pe % 60)::VARCHAR, 2, '0') AS end_clock
FROM s
