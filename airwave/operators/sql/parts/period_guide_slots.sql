-- EPL 2024/2025 guide slots of broadcast dates 2024-10-01 to 2024-10-31, live slots extended, with slot keys.
WITH s AS (
    SELECT DISTINCT start_ts, end_ts, programme, description, channel
    FROM ({build_guide_slots})
    WHERE competition = 'EPL' AND season = '2024/2025'
      AND (start_ts - INTERVAL 2 HOUR)::DATE BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
),
e AS (
    SELECT start_ts, programme, description, channel,
           CASE WHEN coalesce(contains(description, '直播'), false) THEN end_ts + INTERVAL 50 MINUTE
                ELSE end_ts END AS end_ts,
           (start_ts - INTERVAL 2 HOUR)::DATE AS first_day,
           date_diff('second', ((start_ts - INTERVAL 2 HOUR)::DATE)::TIMESTAMP, start_ts) AS key_s
    FROM s
)
SELECT *,
       channel || ' ' || strftime(first_day, '%Y-%m-%d') || ' ' || lpad((key_s // 3600)::VARCHAR, 2, '0') || ':'
           || lpad(((key_s // 60) % 60)::VARCHAR, 2, '0') || ':' || lpad((key_s % 60)::VARCHAR, 2, '0') AS slot_key
FROM e
