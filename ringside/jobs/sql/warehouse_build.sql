-- uses: curated_events, dim_players, dim_servers, player_match_facts, current_sessions, server_windows
-- uses: match_leaderboard, match_overview, match_timeline, server_health, recent_metrics, completed_results
SELECT 'recent_metrics' AS model, count(*) AS row_count, NULL::BIGINT AS run_count FROM recent_metrics
UNION ALL SELECT 'curated_events', count(*), count(DISTINCT (namespace, run_id)) FROM curated_events
UNION ALL SELECT 'dim_players', count(*), count(DISTINCT (namespace, run_id)) FROM dim_players
UNION ALL SELECT 'dim_servers', count(*), count(DISTINCT (namespace, run_id)) FROM dim_servers
UNION ALL SELECT 'player_match_facts', count(*), count(DISTINCT (namespace, run_id)) FROM player_match_facts
UNION ALL SELECT 'current_sessions', count(*), count(DISTINCT (namespace, run_id)) FROM current_sessions
UNION ALL SELECT 'server_windows', count(*), count(DISTINCT (namespace, run_id)) FROM server_windows
UNION ALL SELECT 'match_leaderboard', count(*), count(DISTINCT (namespace, run_id)) FROM match_leaderboard
UNION ALL SELECT 'match_overview', count(*), count(DISTINCT (namespace, run_id)) FROM match_overview
UNION ALL SELECT 'match_timeline', count(*), count(DISTINCT (namespace, run_id)) FROM match_timeline
UNION ALL SELECT 'server_health', count(*), count(DISTINCT (namespace, run_id)) FROM server_health
UNION ALL SELECT 'player_match_history', count(*), count(DISTINCT (namespace, run_id)) FROM completed_results
