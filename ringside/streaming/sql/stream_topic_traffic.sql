-- uses: wire_validate
SELECT topic, window_end, count(*) AS records, count(reason) AS rejected, count(*) / 60 AS per_second
FROM (
    SELECT topic, reason, time_bucket(INTERVAL 10 SECOND, ingested_at) + to_seconds(unnest(range(10, 70, 10)))
        AS window_end
    FROM wire_records JOIN wire_validate USING (topic, partition_id, kafka_offset)
)
GROUP BY ALL
