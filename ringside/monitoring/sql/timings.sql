-- uses: parsed_events
SELECT *, (epoch_us(processed_at) - epoch_us(emitted_at)) / 1e6 AS delay,
    (epoch_us(processed_at) - epoch_us(event_time)) / 1e6 AS age
FROM parsed_events
