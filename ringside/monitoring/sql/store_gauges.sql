-- uses: timings
UNPIVOT (
    SELECT count(*) AS canonical_events, count(*) FILTER (pending) AS pending_late,
        (SELECT count(*) FROM rejections) AS rejected_events,
        quantile_cont(delay, 0.95) FILTER (recent) AS delay_p95_seconds,
        quantile_cont(age, 0.95) FILTER (recent) AS event_age_p95_seconds
    FROM (SELECT *, processed_at > max(processed_at) OVER () - INTERVAL 1 MINUTE AS recent FROM timings)
) ON COLUMNS(*) INTO NAME metric VALUE value
