-- Races of the latest ski event pages in Shanghai time, with venue, nation and event name.
WITH p AS (
    SELECT url, regexp_extract(html, '<title>(.*?)</title>', 1, 's') AS page_title,
           string_split(html, '<div class="table-row">')[2:] AS rows
    FROM ({latest_pages}) WHERE contains(url, 'snow.example.test/event/')
),
r AS (SELECT url, page_title, unnest(rows) AS row FROM p),
f AS (
    SELECT url, page_title,
           regexp_extract(row, 'data-date="([^"]*)"', 1) AS data_date,
           regexp_extract(row, 'data-time="([^"]*)"', 1) AS data_time,
           regexp_extract(row, 'data-iso-date="([^"]*)"', 1) AS iso,
           CASE WHEN contains(row, 'class="clip"') THEN
               regexp_replace(regexp_extract(row, '<div class="clip">(.*?)</div>', 1, 's'), '<[^>]*>', '', 'g') END AS discipline,
           CASE WHEN contains(row, 'class="gender__inner"') THEN
               regexp_replace(regexp_extract(row, '<div class="gender__inner">(.*?)</div>', 1, 's'), '<[^>]*>', '', 'g') END AS g,
           CASE WHEN contains(row, 'class="g-row"') THEN
               regexp_replace(regexp_extract(row, '<div class="g-row">(.*?)</div>', 1, 's'), '<[^>]*>', '', 'g') END AS status_text
    FROM r
),
t AS (
    SELECT *, trim(data_date) AS dd,
           regexp_extract(iso, '([+-])([0-9]{2}):?([0-9]{2})$', 1) AS sgn,
           nullif(regexp_extract(iso, '([+-])([0-9]{2}):?([0-9]{2})$', 2), '')::INT * 3600
               + nullif(regexp_extract(iso, '([+-])([0-9]{2}):?([0-9]{2})$', 3), '')::INT * 60 AS off_s
    FROM f WHERE data_date IS NOT NULL AND trim(data_date) <> ''
),
s AS (
    SELECT *,
           CASE WHEN iso IS NOT NULL AND trim(iso) <> '' THEN
               try_strptime(substr(iso, 1, 19), '%Y-%m-%dT%H:%M:%S')
               - to_seconds(CASE WHEN ends_with(iso, 'Z') THEN 0 WHEN sgn = '-' THEN -off_s ELSE off_s END)
               + INTERVAL 8 HOUR
           ELSE
               try_strptime(dd || ' ' || CASE WHEN month(try_strptime(dd || ' 2024', '%d %b %Y')) >= 8
                                              THEN '2024' ELSE '2025' END, '%d %b %Y')
               + to_seconds(CASE WHEN regexp_full_match(data_time, '[0-9]{1,2}:[0-9]{2}') THEN
                   split_part(data_time, ':', 1)::INT * 3600 + split_part(data_time, ':', 2)::INT * 60 END)
           END AS start_ts
    FROM t
)
SELECT DISTINCT s.url, nullif(regexp_extract(s.url, '/event/([^/]+)/', 1), '') AS event, e.name AS event_name,
       s.start_ts, s.discipline,
       CASE s.g WHEN 'M' THEN 'Men' WHEN 'W' THEN 'Women' ELSE s.g END AS gender,
       CASE WHEN coalesce(contains(s.status_text, 'Cancel'), false) THEN 'cancelled' END AS status,
       string_split(s.page_title, ' - ')[-2] AS venue,
       nullif(regexp_extract(s.page_title, '\((\w{3})\)', 1), '') AS nation
FROM s LEFT JOIN event_codes e ON e.code = nullif(regexp_extract(s.url, '/event/([^/]+)/', 1), '')
