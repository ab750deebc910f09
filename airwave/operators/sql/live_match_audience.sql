-- Live airings and their TVR per league, round and match, without Ligue 1.
SELECT league, round, detail, count(*) AS nn, coalesce(sum(tvr), 0) AS cul_tvr
FROM ({report_measures}) WHERE air = 'Live' AND league IS DISTINCT FROM 'Ligue 1'
GROUP BY league, round, detail
