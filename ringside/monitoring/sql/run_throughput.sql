-- uses: timings
SELECT namespace, run_id, count(*) AS events,
    (epoch_us(max(processed_at)) - epoch_us(min(processed_at))) / 1e6 AS span_seconds,
    quantile_cont(delay, 0.95) AS delay_p95_seconds, max(in_minute) / 60 AS peak_events_per_second
FROM (
    SELECT *, count(*) OVER (PARTITION BY namespace, run_id ORDER BY epoch_us(processed_at) RANGE 59999999 PRECEDING)
        AS in_minute
    FROM timings
)
GROUP BY ALL
