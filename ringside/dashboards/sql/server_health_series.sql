-- uses: server_health
SELECT run_id, server_id, window_start, max(latency_p95_ms) AS latency_p95_ms,
    100 * sum(packets_lost) / nullif(sum(packets_sent), 0) AS packet_loss_pct,
    avg(COLUMNS(['cpu_pct', 'memory_pct', 'tick_ms'])),
    avg(tick_ms) / nullif(avg(target_tick_ms), 0) AS tick_budget_ratio,
    coalesce(round(tick_budget_ratio, 9) > 1, false) AS over_budget, bool_or(incident) AS incident
FROM server_health
WHERE namespace = 'live'
GROUP BY run_id, server_id, window_start
