-- uses: server_windows
SELECT namespace, run_id, server_id, window_start, sample_count, cpu_pct, tick_ms, latency_p95_ms, packet_loss_pct,
    incident, status
FROM server_windows
