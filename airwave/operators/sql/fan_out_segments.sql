-- Each of GER, ESP and EPL gets its own magazine segments plus every whole-episode row.
SELECT c.code, m.row_no
FROM magazine_log m, (SELECT unnest(['GER', 'ESP', 'EPL']) AS code) c
WHERE m.league IS NOT NULL AND trim(m.league) <> ''
  AND (m.league = c.code OR m.league = 'Total Soccer')
