-- uses: regional_samples
SELECT region, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, count(DISTINCT (run_id, server_id)) AS servers,
    count(*) AS samples, count(*) FILTER (incident) AS incident_samples,
    list_aggregate(flatten(list(latency_ms)), 'quantile_cont', 0.95) AS latency_p95_ms,
    100 * sum(packets_lost) / nullif(sum(packets_sent), 0) AS packet_loss_pct, avg(cpu_pct) AS cpu_pct
FROM regional_samples
GROUP BY ALL
