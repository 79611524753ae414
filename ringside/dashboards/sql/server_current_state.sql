-- uses: server_health
SELECT run_id, server_id, region, current_connections, current_online_players, window_start AS latest_window_start,
    latency_p95_ms, packet_loss_pct
FROM server_health
WHERE namespace = 'live'
QUALIFY window_start = max(window_start) OVER (PARTITION BY run_id, server_id, region)
