SELECT cluster_name, polled_at, job_id IS NOT NULL AS dependency_up, completed_count AS checkpoint_completed,
    failed_count AS checkpoint_failed, last_duration_ms AS checkpoint_duration_ms,
    (epoch_us(polled_at) - epoch_us(last_ack_at)) / 1e6 AS checkpoint_age_seconds, checkpoint_age_seconds > 60 AS stale
FROM (SELECT DISTINCT cluster_name, polled_at FROM checkpoint_polls)
LEFT JOIN (
    FROM (SELECT DISTINCT * FROM checkpoint_polls WHERE job_state = 'RUNNING')
    QUALIFY count(*) OVER (PARTITION BY cluster_name, polled_at) = 1
) USING (cluster_name, polled_at)
