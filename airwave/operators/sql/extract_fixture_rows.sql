-- Rows of five or more cells of the first fixture table of every stored fixture page.
WITH t AS (
    SELECT page_id, url,
           regexp_extract(html, '<table[^>]*class=[''"][^''"]*\bstandard_tabelle\b[^''"]*[''"][^>]*>(.*?)</table>',
                          1, 's') AS tbl
    FROM web_pages WHERE contains(url, 'fixtures.example.test/')
),
r AS (SELECT page_id, url, regexp_extract_all(tbl, '<tr[^>]*>(.*?)</tr>', 1, 's') AS trs FROM t),
u AS (SELECT page_id, url, unnest(range(1, len(trs) + 1)) AS i, unnest(trs) AS tr FROM r),
c AS (
    SELECT page_id, url, i,
           list_transform(regexp_extract_all(tr, '<t[dh][^>]*>(.*?)</t[dh]>', 1, 's'),
                          lambda x: regexp_replace(regexp_replace(x, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g'))
               AS cells
    FROM u
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY i)::INT AS row_no,
       CASE regexp_extract(url, 'fixtures\.example\.test/([a-z]+)-', 1)
           WHEN 'epl' THEN 'EPL' WHEN 'esp' THEN 'La Liga' WHEN 'ger' THEN 'Bundesliga'
           WHEN 'fra' THEN 'Ligue 1' WHEN 'ita' THEN 'Serie A' END AS league,
       nullif(regexp_extract(url, '/round-([0-9]+)', 1), '')::INT AS round,
       cells[1] AS date, cells[2] AS time, cells[3] AS home, cells[5] AS away
FROM c WHERE len(cells) >= 5
