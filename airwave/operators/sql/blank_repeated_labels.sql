-- League and air type shown only on their first row of the ordered breakdown.
SELECT ord,
       CASE WHEN ord = min(ord) OVER (PARTITION BY league) THEN league END AS league_label,
       CASE WHEN ord = min(ord) OVER (PARTITION BY league, air_type) THEN air_type END AS air_label
FROM ({channel_breakdown})
