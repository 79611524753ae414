-- uses: curated_events, dim_players, dim_servers, player_match_facts, current_sessions, server_windows, match_status
-- uses: check_open_sessions, check_placements_unique, check_match_outcomes
WITH model_keys (model, model_key) AS (
    SELECT 'curated_events', event_key FROM curated_events
    UNION ALL SELECT 'dim_players', player_match_key FROM dim_players
    UNION ALL SELECT 'dim_servers', server_key FROM dim_servers
    UNION ALL SELECT 'player_match_facts', player_match_key FROM player_match_facts
    UNION ALL SELECT 'current_sessions', session_key FROM current_sessions
    UNION ALL SELECT 'server_windows', window_key FROM server_windows
), key_counts AS (
    FROM unnest(['curated_events', 'dim_players', 'dim_servers', 'player_match_facts', 'current_sessions',
        'server_windows'])
        AS models (model)
    LEFT JOIN (SELECT *, count(*) AS copies FROM model_keys GROUP BY ALL) USING (model)
), results (test_name, failures) AS (
    SELECT 'unique_' || model, count(model_key) FILTER (copies > 1) FROM key_counts GROUP BY model
    UNION ALL SELECT 'not_null_' || model, coalesce(max(copies) FILTER (model_key IS NULL), 0)
    FROM key_counts GROUP BY model
    UNION ALL SELECT 'event_types', count(DISTINCT event_type) FROM curated_events WHERE event_type NOT IN (
        'match_created', 'match_started', 'zone_changed', 'match_finished', 'damage_dealt', 'player_eliminated',
        'player_position_sample', 'player_connected', 'player_disconnected', 'player_reconnected', 'server_sample')
    UNION ALL SELECT 'statuses', count(DISTINCT status) FROM match_status
        WHERE status NOT IN ('running', 'provisional', 'final', 'corrected')
    UNION ALL SELECT 'player_reference', count(player_match_key) FROM player_match_facts
        ANTI JOIN dim_players USING (player_match_key)
    UNION ALL SELECT 'server_reference', count(server_key) FROM server_windows ANTI JOIN dim_servers USING (server_key)
    UNION ALL SELECT 'sessions_closed', count(*) FROM check_open_sessions
    UNION ALL SELECT 'placements_unique', count(*) FROM check_placements_unique
    UNION ALL SELECT 'one_winner', count(*) FROM check_match_outcomes WHERE rule = 'one_winner'
    UNION ALL SELECT 'reconciled_totals', count(*) FROM check_match_outcomes WHERE rule = 'reconciled_totals'
    UNION ALL SELECT 'server_bounds', count(*) FROM server_windows
        WHERE least(packet_loss_pct, latency_p95_ms) < 0 OR packet_loss_pct > 100 OR least(tick_ms, packets_sent) <= 0
    UNION ALL SELECT 'session_counts', count(*) FROM (
        SELECT namespace, run_id, server_id, player_id, session_id FROM current_sessions
        GROUP BY ALL HAVING count(*) > 1 OR min(sequence) < 1
    )
)
SELECT *, failures = 0 AS passed FROM results
