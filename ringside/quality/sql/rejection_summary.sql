-- uses: identified_rejections
SELECT namespace, r.topic, split_part(reason, ':', 1) AS reason_class, count(*) AS records,
    count(run_id || event_id) AS identified, count(envelope) AS recovered,
    min(r.processed_at) AS first_at, max(r.processed_at) AS last_at
FROM identified_rejections AS r LEFT JOIN raw_events USING (namespace, run_id, event_id)
GROUP BY ALL
