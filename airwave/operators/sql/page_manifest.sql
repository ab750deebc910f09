-- Fixture pages of leagues epl, esp, ger, fra, ita and rounds 1 to 38 with the stored fetch covering each.
WITH wanted AS (
    SELECT code, round::INT AS round,
           'https://fixtures.example.test/' || code || '-2024-2025/round-' || round AS url
    FROM (SELECT unnest(['epl', 'esp', 'ger', 'fra', 'ita']) AS code), range(1, 39) r(round)
),
latest AS (
    SELECT url, page_id
    FROM (SELECT url, page_id,
                 row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS k
          FROM web_pages)
    WHERE k = 1
)
SELECT w.code, w.round, w.url, l.page_id, l.page_id IS NOT NULL AS stored
FROM wanted w LEFT JOIN latest l ON l.url = w.url
