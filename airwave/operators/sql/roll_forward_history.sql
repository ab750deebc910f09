-- The 2024-10-31 snapshot: the 2024-09-30 history plus October airings whose key it lacks.
WITH r AS (SELECT file, row_no, league, market, channel, date, start_ts FROM ({match_report})),
h AS (SELECT * FROM r WHERE date < DATE '2024-10-01'),
p AS (SELECT * FROM r WHERE date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31')
SELECT DATE '2024-10-31' AS as_of, * FROM h
UNION ALL
SELECT DATE '2024-10-31' AS as_of, * FROM p
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.league = p.league AND h.market = p.market AND h.channel = p.channel
                                    AND h.date = p.date AND h.start_ts = p.start_ts)
