-- Each league's round winner of highest first-showing TVR.
SELECT league, round, detail, nn, cul_tvr
FROM (SELECT *, row_number() OVER (PARTITION BY league ORDER BY cul_tvr DESC, round ASC NULLS LAST) AS k
      FROM ({top_first_run_match_per_round}))
WHERE k = 1
