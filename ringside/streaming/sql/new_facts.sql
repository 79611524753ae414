-- uses: first_arrivals
SELECT namespace, run_id, event_id, body AS envelope, topic, partition_id, kafka_offset, ingested_at, excessively_late
FROM first_arrivals ANTI JOIN raw_events USING (namespace, run_id, event_id)
