-- Live airings, and a non-live airing only when it is the first showing on its channel.
SELECT file, row_no, league, round, channel, detail,
       CASE WHEN air = 'Live' THEN 'Live' ELSE 'Delay' END AS air_type, start_ts
FROM (SELECT *, row_number() OVER (PARTITION BY league, round, channel, detail
                                   ORDER BY start_ts, file, row_no) AS k
      FROM ({match_report}))
WHERE air = 'Live' OR k = 1
