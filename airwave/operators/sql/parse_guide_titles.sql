-- Distinct raw guide titles split into programme and a normalised 'VS' matchup.
WITH t AS (
    SELECT DISTINCT title FROM ({extract_guide_entries}) WHERE title IS NOT NULL
),
s AS (
    SELECT title,
           list_filter(string_split(regexp_replace(replace(title, '?)', ')'), '\?+(第[0-9]+轮)', '\1', 'g'), '?'),
                       lambda x: x <> '') AS parts
    FROM t
),
pd AS (
    SELECT title, CASE WHEN len(parts) > 0 THEN parts[1] END AS p,
           CASE WHEN len(parts) > 1 THEN array_to_string(parts[2:], ' ') END AS d
    FROM s
),
m AS (
    SELECT title,
           CASE WHEN d IS NULL AND coalesce(regexp_matches(p, '[(（]([^)）]*)[)）]'), false)
                THEN regexp_replace(p, '[(（][^)）]*[)）]', '', 'g') ELSE p END AS programme,
           CASE WHEN d IS NULL THEN
                    CASE WHEN coalesce(regexp_matches(p, '[(（]([^)）]*)[)）]'), false)
                         THEN regexp_extract(p, '[(（]([^)）]*)[)）]', 1) END
                WHEN regexp_matches(d, '[(（]([^)）]*)[)）]')
                     AND regexp_extract(d, '[(（]([^)）]*)[)）]', 1) <> '直播'
                THEN regexp_extract(d, '[(（]([^)）]*)[)）]', 1)
                ELSE d END AS m
    FROM pd
)
SELECT title, programme,
       CASE WHEN contains(m, 'VS') THEN m WHEN contains(m, '—') THEN replace(m, '—', 'VS')
            ELSE replace(m, '-', 'VS') END AS description
FROM m
