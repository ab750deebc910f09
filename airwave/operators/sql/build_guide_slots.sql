-- Deduplicated, tagged, timed slots of the guide channel from football guide pages and hand rows for gap dates.
WITH listed AS (
    SELECT date, time, title FROM ({dated_guide_entries})
    WHERE contains(url, 'tvguide.example.test/epg/football/')
      AND NOT coalesce(contains(title, '当前没有节目安排'), false)
),
rows AS (
    SELECT * FROM listed UNION ALL SELECT * FROM ({select_backfill})
),
timed AS (
    SELECT DISTINCT
           date::TIMESTAMP + to_seconds(CASE WHEN regexp_full_match(tm, '[0-9]{1,2}:[0-9]{2}') THEN
               split_part(tm, ':', 1)::INT * 3600 + split_part(tm, ':', 2)::INT * 60 END) AS start_ts,
           regexp_replace(title, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS title
    FROM (SELECT *, regexp_replace(time, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS tm FROM rows)
),
tagged AS (
    SELECT t.*,
           (SELECT arg_min(k.value, k.ord) FROM keyword_rules k
            WHERE k.kind = 'competition' AND contains(t.title, k.keyword)) AS competition,
           (SELECT arg_min(k.value, k.ord) FROM keyword_rules k
            WHERE k.kind = 'season' AND contains(t.title, k.keyword)) AS season,
           list_filter(string_split(regexp_replace(replace(t.title, '?)', ')'), '\?+(第[0-9]+轮)', '\1', 'g'), '?'),
                       lambda x: x <> '') AS parts
    FROM timed t
    WHERE t.start_ts IS NOT NULL AND t.start_ts < TIMESTAMP '2025-06-01 02:00:00'
)
SELECT start_ts, start_ts + INTERVAL 80 MINUTE AS end_ts, title,
       CASE WHEN len(parts) > 0 THEN parts[1] END AS programme,
       CASE WHEN len(parts) > 1 THEN array_to_string(parts[2:], ' ') END AS description,
       competition, season, 'CCTV Football Channel' AS channel
FROM tagged WHERE competition IS NOT NULL
