-- uses: curated_events
SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) AS window_start, unnest(from_json(payload, '{
    "cpu_pct": "DOUBLE", "memory_pct": "DOUBLE", "latency_ms": ["DOUBLE"], "packets_sent": "BIGINT",
    "packets_lost": "BIGINT",
    "tick_ms": "DOUBLE", "target_tick_ms": "DOUBLE", "online_players": "INT", "incident": "BOOLEAN"}'))
FROM curated_events
WHERE event_type = 'server_sample'
