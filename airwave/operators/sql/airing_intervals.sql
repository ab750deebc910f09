-- Start and end timestamps of every cleaned airing from its date and 26-hour clocks.
WITH p AS (
    SELECT file, row_no, date, start, "end", dur,
           coalesce(regexp_full_match(start, '[0-9]+:[0-9]+:[0-9]+')
                    AND regexp_full_match("end", '[0-9]+:[0-9]+:[0-9]+')
                    AND regexp_full_match(dur, '[0-9]+:[0-9]+:[0-9]+'), false) AS ok
    FROM ({clean_programme_export})
),
s AS (
    SELECT *,
           CASE WHEN regexp_full_match(start, '[0-9]+:[0-9]+:[0-9]+') THEN
               split_part(start, ':', 1)::INT * 3600 + split_part(start, ':', 2)::INT * 60
               + split_part(start, ':', 3)::INT END AS start_s,
           CASE WHEN regexp_full_match("end", '[0-9]+:[0-9]+:[0-9]+') THEN
               split_part("end", ':', 1)::INT * 3600 + split_part("end", ':', 2)::INT * 60
               + split_part("end", ':', 3)::INT END AS end_s,
           CASE WHEN regexp_full_match(dur, '[0-9]+:[0-9]+:[0-9]+') THEN
               split_part(dur, ':', 1)::INT * 3600 + split_part(dur, ':', 2)::INT * 60
               + split_part(dur, ':', 3)::INT END AS dur_s
    FROM p
),
t AS (
    SELECT *, date::TIMESTAMP + to_seconds(start_s) AS st, date::TIMESTAMP + to_seconds(end_s) AS en FROM s
)
SELECT file, row_no,
       CASE WHEN ok THEN st END AS start_ts,
       CASE WHEN ok THEN (CASE WHEN en < st THEN en + INTERVAL 1 DAY ELSE en END) END AS end_ts,
       dur_s::INT AS dur_s, NOT ok AS bad_clock
FROM t
