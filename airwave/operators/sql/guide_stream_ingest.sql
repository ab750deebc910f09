-- Distinct guide entries of days closed by a later fetch: dated at least one day before the latest fetch.
WITH e AS (
    SELECT date, time, regexp_replace(title, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS title
    FROM ({dated_guide_entries})
)
SELECT DISTINCT date, time, title FROM e
WHERE date IS NOT NULL AND NOT coalesce(contains(title, '当前没有节目安排'), false)
  AND date <= (SELECT max(fetched_at)::DATE FROM web_pages) - 1
