-- TVR of each match's first showing per channel, summed per league, round and match, without Ligue 1.
SELECT league, round, detail, count(*) AS nn, coalesce(sum(tvr), 0) AS cul_tvr
FROM (SELECT *, row_number() OVER (PARTITION BY league, round, detail, channel
                                   ORDER BY start_ts, file, row_no) AS k
      FROM ({report_measures}) WHERE league IS DISTINCT FROM 'Ligue 1')
WHERE k = 1
GROUP BY league, round, detail
