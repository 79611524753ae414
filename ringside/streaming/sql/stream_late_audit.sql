-- uses: first_arrivals
SELECT namespace, run_id, event_id, topic, partition_id, kafka_offset, event_time, watermark,
    'older than watermark minus allowed lateness' AS reason
FROM first_arrivals
WHERE excessively_late
