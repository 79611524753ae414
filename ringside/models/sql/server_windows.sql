-- uses: server_samples
SELECT namespace, run_id, server_id, window_start,
    md5(namespace || '/' || run_id || '/' || server_id || '/' || timezone('UTC', window_start) || '+00') AS window_key,
    md5(namespace || '/' || run_id || '/' || server_id) AS server_key,
    count(*) AS sample_count,
    avg(COLUMNS(['cpu_pct', 'memory_pct', 'tick_ms', 'target_tick_ms'])),
    sum(packets_lost)::BIGINT AS packets_lost,
    sum(packets_sent)::BIGINT AS packets_sent,
    100 * sum(packets_lost) / nullif(sum(packets_sent), 0) AS packet_loss_pct,
    list_aggregate(flatten(list(latency_ms)), 'quantile_cont', 0.95) AS latency_p95_ms,
    bool_or(incident) AS incident,
    max(event_time) AS source_last_event_at,
    max(processed_at) AS processed_at,
    if(count(corrected_at) > 0, 'corrected', 'provisional') AS status
FROM server_samples
GROUP BY namespace, run_id, server_id, window_start
