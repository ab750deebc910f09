-- The stored report after EPL is rewritten with its October 2024 rows only.
SELECT file, row_no, league, date FROM ({match_report})
WHERE league IS DISTINCT FROM 'EPL' OR date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
