-- Games of the latest curling draw pages, one row per game, in Shanghai time.
WITH p AS (
    SELECT url, regexp_extract(html, '<span id="LabelPlace">(.*?)</span>', 1, 's') AS place,
           regexp_extract_all(html, '<tr valign="top">(.*?)</tr>', 1, 's') AS trs
    FROM ({latest_pages}) WHERE contains(url, 'curling.example.test/draws/')
),
r AS (
    SELECT url, place, list_transform(regexp_extract_all(tr, '<td[^>]*>(.*?)</td>', 1, 's'),
                                      lambda x: replace(regexp_replace(x, '<[^>]*>', '', 'g'), '&nbsp;', chr(160)))
               AS cells
    FROM (SELECT url, place, unnest(trs) AS tr FROM p)
),
g AS (
    SELECT url, place, cells, unnest(range(1, (len(cells) - 1) // 3 + 1)) AS game_no
    FROM r WHERE len(cells) >= 2
),
t AS (
    SELECT url, place, cells[1] AS stage, cells[2] AS time_text, game_no,
           replace(cells[3 * game_no], chr(160), '') AS game,
           string_split(place, ', ')[-1] AS country
    FROM g
),
z AS (SELECT country, arg_min(zone, ord) AS zone FROM zone_list GROUP BY country),
s AS (
    SELECT t.*, z.zone,
           CASE WHEN strpos(game, ' ') > 0 THEN left(game, strpos(game, ' ') - 1) ELSE game END AS team_1,
           CASE WHEN strpos(game, ' ') > 0 THEN substr(game, strpos(game, ' ') + 1) END AS team_2,
           regexp_extract(trim(time_text), '^([0-9]{1,2} [A-Za-z]{3})', 1) AS dm,
           regexp_extract(trim(time_text), '([0-9]{1,2}:[0-9]{2})$', 1) AS hm
    FROM t LEFT JOIN z ON z.country = t.country
),
l AS (
    SELECT *,
           try_strptime(dm || ' ' || CASE WHEN month(try_strptime(dm || ' 2024', '%d %b %Y')) >= 8
                                          THEN '2024' ELSE '2025' END, '%d %b %Y')
           + to_seconds(CASE WHEN regexp_full_match(hm, '[0-9]{1,2}:[0-9]{2}') THEN
               split_part(hm, ':', 1)::INT * 3600 + split_part(hm, ':', 2)::INT * 60 END) AS local_ts
    FROM s
)
SELECT string_split(url, '/')[-1] AS competition, stage, game_no::INT AS game_no, team_1, team_2, place,
       CASE WHEN zone IS NOT NULL THEN timezone('Asia/Shanghai', timezone(zone, local_ts)) END AS start_ts
FROM l WHERE team_1 IS NOT NULL AND team_1 <> ''
