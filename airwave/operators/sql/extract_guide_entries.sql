-- Programme entries (p.normal inside div#liveepg) of every stored guide page fetch, in document order.
WITH pg AS (
    SELECT page_id, regexp_extract(html, '<div[^>]*id="liveepg"[^>]*>(.*?)</div>', 1, 's') AS epg
    FROM web_pages WHERE contains(url, 'tvguide.example.test/epg/')
),
ps AS (SELECT page_id, regexp_extract_all(epg, '<p[\s>][^>]*>.*?</p>|<p>.*?</p>', 0, 's') AS ps FROM pg),
u AS (SELECT page_id, unnest(range(1, len(ps) + 1)) AS i, unnest(ps) AS p FROM ps),
n AS (
    SELECT page_id, i, regexp_extract(p, '^<p([^>]*)>', 1) AS attrs,
           regexp_extract_all(p, '<span[^>]*>.*?</span>', 0, 's') AS spans
    FROM u
),
k AS (
    SELECT *, list_position(list_transform(spans, lambda s: regexp_matches(s, '^<span[^>]*class="[^"]*\bepgtime\b')),
                            true) AS t_at
    FROM n WHERE regexp_matches(attrs, 'class="[^"]*\bnormal\b[^"]*"')
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY i)::INT AS position,
       CASE WHEN regexp_matches(attrs, 'title="') THEN regexp_extract(attrs, 'title="([^"]*)"', 1) END AS title_attr,
       CASE WHEN t_at > 0 THEN regexp_extract(spans[t_at], '^<span[^>]*>(.*)</span>$', 1, 's') END AS time,
       CASE WHEN t_at > 0 AND t_at < len(spans)
            THEN regexp_extract(spans[t_at + 1], '^<span[^>]*>(.*)</span>$', 1, 's') END AS title
FROM k
