-- uses: checked_records
SELECT *, coalesce(event_time < watermark - INTERVAL 60 SECOND, false) AS excessively_late
FROM (
    SELECT *, max(event_time) OVER (
        PARTITION BY topic, partition_id ORDER BY ingested_at, kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING
            AND 1 PRECEDING
    ) - INTERVAL 10 SECOND AS watermark
    FROM checked_records
)
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY namespace, run_id, event_id ORDER BY ingested_at, topic, partition_id, kafka_offset
) = 1
