-- uses: wire_decode
WITH ticks AS (
    SELECT DISTINCT time_bucket(INTERVAL 10 SECOND, ingested_at) + to_seconds(unnest([0, 10, 20])) AS tick
    FROM wire_decode
), marks AS (
    SELECT tick, max(event_time) - INTERVAL 10 SECOND AS mark
    FROM ticks JOIN wire_decode ON ingested_at <= tick
    GROUP BY tick, topic, partition_id
    HAVING max(ingested_at) > tick - INTERVAL 15 SECOND
)
SELECT tick, count(*) AS active_partitions, min(mark) AS slowest_mark, max(min(mark)) OVER (ORDER BY tick) AS watermark
FROM marks
GROUP BY tick
