-- uses: session_events
SELECT namespace, run_id, server_id, player_id, session_id,
    md5(namespace || '/' || run_id || '/' || server_id || '/' || player_id || '/' || session_id) AS session_key,
    sequence, connected, event_time AS source_last_event_at, processed_at
FROM session_events
QUALIFY row_number() OVER (
    PARTITION BY namespace, run_id, server_id, player_id, session_id ORDER BY sequence DESC, event_id
) = 1
