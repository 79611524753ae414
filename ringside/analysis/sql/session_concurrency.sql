-- uses: session_events
WITH windows AS (
    SELECT namespace, run_id, server_id, window_start, count(*) FILTER (event_type = 'player_connected') AS connects,
        count(*) FILTER (event_type = 'player_disconnected') AS disconnects,
        count(*) FILTER (event_type = 'player_reconnected') AS reconnects
    FROM session_events
    GROUP BY ALL
), states AS (
    SELECT w.*, player_id, session_id, first(connected ORDER BY sequence DESC, event_id) AS connected
    FROM windows AS w JOIN session_events USING (namespace, run_id, server_id)
    WHERE event_time < w.window_start + INTERVAL 10 SECOND
    GROUP BY ALL
)
SELECT * EXCLUDE (player_id, session_id, connected), count(*) FILTER (connected) AS connections FROM states GROUP BY ALL
