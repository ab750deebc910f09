-- The latest fetch of every stored url and how often it was fetched.
SELECT url, page_id, fetched_at, n_fetches
FROM (SELECT url, page_id, fetched_at,
             count(*) OVER (PARTITION BY url) AS n_fetches,
             row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS k
      FROM web_pages)
WHERE k = 1
