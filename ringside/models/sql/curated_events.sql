-- uses: parsed_events
SELECT namespace, run_id, event_id, md5(namespace || '/' || run_id || '/' || event_id) AS event_key,
    event_type, match_id, server_id, player_id, sequence, event_time, emitted_at, payload,
    topic, partition_id, kafka_offset, ingested_at, processed_at, corrected_at
FROM parsed_events
WHERE NOT pending
