-- uses: timings
SELECT time_bucket(INTERVAL 1 MINUTE, processed_at) AS minute_start, count(*) AS events,
    count(*) FILTER (excessively_late) AS late_events,
    quantile_cont(delay, 0.95) AS delay_p95_seconds, quantile_cont(age, 0.95) AS event_age_p95_seconds
FROM timings
GROUP BY ALL
