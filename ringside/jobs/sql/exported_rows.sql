-- The source and run of every row in a snapshot of all live runs.
-- uses: match_leaderboard, match_overview, match_timeline, server_health, run_freshness
SELECT 'recent_metrics' AS source, NULL AS run_id
FROM metric_samples
WHERE sampled_at > (SELECT max(processed_at) FROM raw_events) - INTERVAL 15 MINUTE
UNION ALL SELECT 'match_leaderboard', run_id FROM match_leaderboard WHERE namespace = 'live'
UNION ALL SELECT 'match_overview', run_id FROM match_overview WHERE namespace = 'live'
UNION ALL SELECT 'match_timeline', run_id FROM match_timeline WHERE namespace = 'live'
UNION ALL SELECT 'server_health', run_id FROM server_health WHERE namespace = 'live'
UNION ALL SELECT 'run_freshness', run_id FROM run_freshness WHERE namespace = 'live'
