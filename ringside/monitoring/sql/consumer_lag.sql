SELECT *, (sum(committed_lag) OVER (PARTITION BY polled_at))::BIGINT AS total_lag
FROM (
    SELECT polled_at, topic, partition_id, end_offset,
        if(end_offset - baseline IS NULL, NULL, greatest(end_offset - baseline, 0)) AS committed_lag
    FROM (SELECT DISTINCT *, if(committed_offset < 0, low_offset, committed_offset) AS baseline FROM offset_polls)
)
