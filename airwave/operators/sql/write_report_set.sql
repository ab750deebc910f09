-- Row counts of the five summary tables of a run.
SELECT 'period_summaries' AS table_name, count(*) AS n_rows FROM ({period_summaries})
UNION ALL SELECT 'channel_breakdown', count(*) FROM ({channel_breakdown})
UNION ALL SELECT 'top_live_match_per_round', count(*) FROM ({top_live_match_per_round})
UNION ALL SELECT 'top_first_run_match_per_round', count(*) FROM ({top_first_run_match_per_round})
UNION ALL SELECT 'top_match_per_league', count(*) FROM ({top_match_per_league})
