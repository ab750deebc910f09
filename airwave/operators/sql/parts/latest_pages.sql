-- The latest fetch of every stored url.
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS fetch_rank
    FROM web_pages)
WHERE fetch_rank = 1
