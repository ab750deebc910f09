-- Match report rows with their headline TVR and reach values.
SELECT *,
       list_filter(metrics, lambda m: m.target = 'All 4 years +' AND m.name = 'TVR(000)')[1].value AS tvr,
       list_filter(metrics, lambda m: m.target = 'All 4 years +' AND m.name = 'Rch(000)')[1].value AS rch
FROM ({match_report})
