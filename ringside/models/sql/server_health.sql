-- uses: server_windows, dim_servers, server_occupancy
SELECT namespace, run_id, server_id, region, window_start, sample_count, cpu_pct, memory_pct, tick_ms, target_tick_ms,
    packets_lost, packets_sent, packet_loss_pct, latency_p95_ms, incident, status,
    coalesce(current_connections, 0) AS current_connections,
    coalesce(current_online_players, 0) AS current_online_players
FROM server_windows
JOIN dim_servers USING (namespace, run_id, server_id)
LEFT JOIN server_occupancy USING (namespace, run_id, server_id)
