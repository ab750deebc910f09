-- Guide entries with the page's url and its day.
SELECT e.*, w.url,
       try_strptime(nullif(regexp_extract(w.url, '/([0-9]{8})(?:$|[/?#])', 1), ''), '%Y%m%d')::DATE AS date
FROM ({extract_guide_entries}) e JOIN web_pages w ON w.page_id = e.page_id
