-- Guide dates whose stored page shows the no-schedule placeholder, and whether hand rows exist for them.
SELECT DISTINCT g.date, g.date IN (SELECT date FROM manual_guide WHERE date IS NOT NULL) AS has_manual
FROM ({dated_guide_entries}) g
WHERE coalesce(contains(g.title, '当前没有节目安排'), false) AND g.date IS NOT NULL
