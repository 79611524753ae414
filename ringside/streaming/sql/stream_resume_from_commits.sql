-- uses: checked_records
WITH polled AS (
    SELECT topic, partition_id, arg_max(committed_offset, polled_at) FILTER (committed_offset >= 0) AS last_commit,
        arg_max(low_offset, polled_at) FILTER (low_offset IS NOT NULL) AS last_low
    FROM offset_polls
    GROUP BY ALL
), placed AS (
    SELECT *, coalesce(last_commit, min(kafka_offset) OVER (PARTITION BY topic, partition_id)) AS start_offset
    FROM checked_records LEFT JOIN polled USING (topic, partition_id)
), added AS (
    SELECT DISTINCT ON (namespace, run_id, event_id) topic, partition_id, kafka_offset, true AS is_new
    FROM placed ANTI JOIN raw_events USING (namespace, run_id, event_id)
    WHERE kafka_offset >= start_offset AND reason IS NULL
    ORDER BY ingested_at, topic, partition_id, kafka_offset
)
SELECT topic, partition_id, start_offset, count(*) FILTER (kafka_offset < start_offset) AS skipped,
    count(*) FILTER (kafka_offset >= start_offset) AS consumed, count(is_new) AS new_facts,
    greatest(coalesce(last_low - last_commit, 0), 0) AS expired_offsets
FROM placed LEFT JOIN added USING (topic, partition_id, kafka_offset)
GROUP BY ALL
