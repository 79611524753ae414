-- uses: checked_records
SELECT topic, partition_id, kafka_offset, reason FROM checked_records
