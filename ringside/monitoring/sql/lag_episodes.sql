-- uses: consumer_lag
SELECT topic, partition_id, min(polled_at) AS started_at, count(*) AS polls, max(committed_lag) AS peak_lag,
    first(polled_at ORDER BY committed_lag DESC, polled_at) AS peak_at, drained_at,
    (epoch_us(drained_at) - epoch_us(peak_at)) / 1e6 AS recovery_seconds
FROM (
    SELECT *, min(polled_at) FILTER (committed_lag = 0) OVER (PARTITION BY topic, partition_id ORDER BY polled_at DESC)
        AS drained_at
    FROM consumer_lag
)
WHERE committed_lag > 0
GROUP BY topic, partition_id, drained_at
