-- Cleaned airings without each league's non-boundary rows on its earliest non-boundary date.
WITH p AS (
    SELECT file, row_no, league, date,
           coalesce("end" = '26:00:00' OR start = '02:00:00', false) AS boundary
    FROM ({clean_programme_export})
),
firsts AS (SELECT league, min(date) AS first_day FROM p WHERE NOT boundary GROUP BY league)
SELECT p.file, p.row_no, p.league, p.date
FROM p LEFT JOIN firsts f ON f.league IS NOT DISTINCT FROM p.league
WHERE p.boundary OR f.first_day IS NULL OR p.date IS DISTINCT FROM f.first_day
