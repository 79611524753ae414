-- uses: reliability_readings, recent_metrics
PIVOT (FROM reliability_readings SEMI JOIN recent_metrics USING (sampled_at))
ON metric IN (
    'committed_lag', 'persisted_events_per_second', 'delay_p95_seconds', 'event_age_p95_seconds',
    'checkpoint_duration_ms')
USING first(value)
