-- Request lines of the EPL guide slots of October 2024, split at the broadcast-day boundary.
WITH a AS (
    SELECT s.*, c.code, greatest(s.first_day, (s.end_ts - INTERVAL 7201 SECOND)::DATE) AS last_day
    FROM ({period_guide_slots}) s JOIN channel_codes c ON c.channel = s.channel
),
p AS (SELECT *, unnest(range(0, date_diff('day', first_day, last_day) + 1)) AS i FROM a),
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
       || ' ' || slot_key AS line,
       slot_key
FROM s
