-- Team names of fixture pages and airing descriptions that no alias resolves.
WITH latest AS (
    SELECT page_id FROM (
        SELECT page_id, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS k
        FROM web_pages WHERE contains(url, 'fixtures.example.test/'))
    WHERE k = 1
),
fx AS (
    SELECT 'fixtures' AS source, unnest([home, away]) AS name
    FROM ({extract_fixture_rows}) WHERE page_id IN (SELECT page_id FROM latest)
),
air AS (
    SELECT 'airings' AS source,
           unnest([CASE WHEN strpos(description, 'VS') > 0 THEN left(description, strpos(description, 'VS') - 1)
                        ELSE description END,
                   replace(regexp_replace(CASE WHEN strpos(description, 'VS') > 0
                                               THEN substr(description, strpos(description, 'VS') + 2) END,
                                          '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '(直播)', '')])
               AS name
    FROM ({rated_airings})
),
n AS (
    SELECT source, regexp_replace(name, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS name
    FROM (SELECT * FROM fx UNION ALL SELECT * FROM air)
)
SELECT source, name, count(*) AS n FROM n
WHERE name IS NOT NULL AND name <> '' AND name NOT IN (SELECT alias FROM team_aliases)
GROUP BY source, name
