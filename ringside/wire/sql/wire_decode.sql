-- uses: wire_texts
SELECT topic, partition_id, kafka_offset, namespace, body, ingested_at,
    CASE WHEN times[1] <= ingested_at + INTERVAL 30 SECOND THEN times[1] END AS event_time
FROM wire_texts
