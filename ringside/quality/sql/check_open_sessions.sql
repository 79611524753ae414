-- uses: current_sessions, match_status
SELECT namespace, run_id, server_id, player_id, session_id, sequence, source_last_event_at
FROM current_sessions ANTI JOIN (
    FROM match_status
    WHERE status IN ('running', 'provisional')
        OR processed_at > (SELECT max(processed_at) FROM raw_events) - INTERVAL 30 SECOND
) USING (namespace, run_id)
WHERE connected
