SELECT sampled_at, metric, if(metric = 'committed_lag', sum(value), max(value)) AS value
FROM metric_samples
WHERE metric IN (
    'committed_lag', 'persisted_events_per_second', 'delay_p95_seconds', 'event_age_p95_seconds',
    'checkpoint_duration_ms')
GROUP BY sampled_at, metric
