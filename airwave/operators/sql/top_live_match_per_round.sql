-- The live match of highest TVR in each league and round, with the dates and timeslots it aired live.
WITH top AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league, round ORDER BY cul_tvr DESC,
                                                detail ASC NULLS LAST) AS k
                   FROM ({live_match_audience}))
    WHERE k = 1
),
slots AS (
    SELECT DISTINCT league, round, detail, date, strftime(date, '%A') AS weekday, timeslot
    FROM ({match_report}) WHERE air = 'Live'
)
SELECT t.league, t.round, t.detail, s.date, s.weekday, s.timeslot, t.nn, t.cul_tvr
FROM top t LEFT JOIN slots s ON s.league IS NOT DISTINCT FROM t.league AND s.round IS NOT DISTINCT FROM t.round
                           AND s.detail IS NOT DISTINCT FROM t.detail
