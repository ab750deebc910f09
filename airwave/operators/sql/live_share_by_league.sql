-- Live and delayed TVR per league and the live share.
SELECT league, live_tvr, delay_tvr,
       CASE WHEN live_tvr + delay_tvr <> 0 THEN live_tvr::DOUBLE / (live_tvr + delay_tvr)::DOUBLE END AS live_share
FROM (SELECT league,
             coalesce(sum(cul_tvr) FILTER (WHERE air_type = 'Live'), 0) AS live_tvr,
             coalesce(sum(cul_tvr) FILTER (WHERE air_type = 'Delay'), 0) AS delay_tvr
      FROM ({channel_breakdown}) GROUP BY league)
