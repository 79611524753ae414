-- uses: match_timeline, server_health_series, reliability_series
UNPIVOT (
    SELECT run_id, match_id AS series, window_start AS plotted_at, alive_players,
        eliminations AS eliminations_per_window
    FROM match_timeline WHERE namespace = 'live'
    UNION ALL BY NAME
    SELECT run_id, server_id AS series, window_start AS plotted_at, latency_p95_ms, packet_loss_pct, cpu_pct,
        memory_pct, tick_ms
    FROM server_health_series
    UNION ALL BY NAME
    SELECT * RENAME (sampled_at AS plotted_at, persisted_events_per_second AS events_per_second) FROM reliability_series
) ON COLUMNS(* EXCLUDE (run_id, series, plotted_at)) INTO NAME chart VALUE value
