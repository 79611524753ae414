-- uses: checked_records, first_arrivals, new_facts
SELECT c.namespace, topic, count(*) AS records, count(c.reason) AS rejected,
    count(*) FILTER (c.reason IS NULL) AS validated,
    count(*) FILTER (c.reason IS NULL AND f.event_id IS NULL) AS duplicates,
    count(f.event_id) FILTER (n.event_id IS NULL) AS already_stored,
    count(n.event_id) AS inserted,
    count(*) FILTER (f.excessively_late) AS late
FROM checked_records AS c
LEFT JOIN first_arrivals AS f USING (topic, partition_id, kafka_offset)
LEFT JOIN new_facts AS n USING (topic, partition_id, kafka_offset)
GROUP BY ALL
