-- uses: dim_players, dim_servers, player_match_facts, current_sessions, server_windows
-- uses: check_open_sessions, check_placements_unique, check_match_outcomes
-- One row per failure of the data tests that validated facts can fail at all.
SELECT namespace, run_id, 'unique_' || model AS test_name
FROM (
    SELECT namespace, run_id, 'dim_players' AS model, player_match_key AS model_key FROM dim_players
    UNION ALL SELECT namespace, run_id, 'dim_servers', server_key FROM dim_servers
    UNION ALL SELECT namespace, run_id, 'player_match_facts', player_match_key FROM player_match_facts
    UNION ALL SELECT namespace, run_id, 'current_sessions', session_key FROM current_sessions
)
GROUP BY namespace, run_id, model, model_key HAVING count(model_key) > 1
UNION ALL SELECT namespace, run_id, 'server_reference' FROM server_windows ANTI JOIN dim_servers USING (server_key)
UNION ALL SELECT namespace, run_id, 'sessions_closed' FROM check_open_sessions
UNION ALL SELECT namespace, run_id, 'placements_unique' FROM check_placements_unique
UNION ALL SELECT namespace, run_id, rule FROM check_match_outcomes
