-- The match of highest first-showing TVR in each league and round.
SELECT league, round, detail, nn, cul_tvr
FROM (SELECT *, row_number() OVER (PARTITION BY league, round ORDER BY cul_tvr DESC, detail ASC NULLS LAST) AS k
      FROM ({first_run_audience}))
WHERE k = 1
