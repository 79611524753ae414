-- uses: checked_records
SELECT namespace, topic, partition_id, kafka_offset, reason, body
FROM checked_records ANTI JOIN rejections USING (namespace, topic, partition_id, kafka_offset)
WHERE reason IS NOT NULL
