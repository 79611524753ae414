-- uses: match_leaderboard, match_overview, match_timeline, server_health, run_freshness, recent_metrics, metric_current
SELECT 'recent_metrics' AS dataset, count(*) AS row_count, NULL::BIGINT AS run_count FROM recent_metrics
UNION ALL SELECT 'metric_current', count(*), NULL FROM metric_current
UNION ALL SELECT 'leaderboard', count(*), count(DISTINCT run_id) FROM match_leaderboard WHERE namespace = 'live'
UNION ALL SELECT 'match_overview', count(*), count(DISTINCT run_id) FROM match_overview WHERE namespace = 'live'
UNION ALL SELECT 'match_timeline', count(*), count(DISTINCT run_id) FROM match_timeline WHERE namespace = 'live'
UNION ALL SELECT 'server_health', count(*), count(DISTINCT run_id) FROM server_health WHERE namespace = 'live'
UNION ALL SELECT 'freshness', count(*), count(DISTINCT run_id) FROM run_freshness WHERE namespace = 'live'
UNION ALL SELECT 'server_sessions', count(DISTINCT (run_id, server_id, region)), count(DISTINCT run_id)
    FROM server_health WHERE namespace = 'live'
