-- uses: parsed_events
SELECT *, (epoch_us(max(processed_at) OVER ()) - epoch_us(processed_at)) / 1e6 AS data_age_seconds,
    row_number() OVER (PARTITION BY namespace ORDER BY processed_at DESC, run_id) = 1 AS is_latest
FROM (
    SELECT namespace, run_id, max(event_time) AS source_last_event_at, max(processed_at) AS processed_at,
        count(*) FILTER (pending) AS pending_late
    FROM parsed_events
    GROUP BY ALL
)
