-- uses: server_windows, session_events
WITH marked AS (
    SELECT *, window_start IS DISTINCT FROM INTERVAL 10 SECOND
        + lag(window_start) OVER (PARTITION BY namespace, run_id, server_id ORDER BY window_start) AS opens
    FROM server_windows
    WHERE incident
), episodes AS (
    SELECT namespace, run_id, server_id, started_at, max(window_start) + INTERVAL 10 SECOND AS ended_at,
        count(*) AS windows, max(latency_p95_ms) AS peak_latency_p95_ms,
        100 * sum(packets_lost) / nullif(sum(packets_sent), 0) AS packet_loss_pct
    FROM (
        SELECT *, max(window_start) FILTER (opens)
            OVER (PARTITION BY namespace, run_id, server_id ORDER BY window_start)
            AS started_at
        FROM marked
    )
    GROUP BY ALL
)
SELECT e.*, count(event_id) AS disconnects, count(DISTINCT player_id) AS players_affected
FROM episodes AS e LEFT JOIN session_events AS s
    ON s.namespace = e.namespace AND s.run_id = e.run_id AND s.server_id = e.server_id
    AND event_type = 'player_disconnected' AND event_time >= started_at AND event_time < ended_at
GROUP BY ALL
