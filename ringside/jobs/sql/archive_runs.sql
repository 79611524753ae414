SELECT namespace, run_id, sha256(namespace || run_id)[:16] AS run_token, 1 AS format_version, count(*) AS row_count,
    count(*) FILTER (excessively_late AND corrected_at IS NULL) AS pending_late,
    first(event_id ORDER BY topic, partition_id, kafka_offset, event_id) AS first_event_id,
    last(event_id ORDER BY topic, partition_id, kafka_offset, event_id) AS last_event_id
FROM raw_events
GROUP BY namespace, run_id
