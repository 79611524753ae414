-- uses: parsed_events
SELECT namespace, run_id, topic, if(topic IN ('session.v1', 'server.v1'), server_id, match_id) AS entity_id,
    lag(sequence, 1, 0) OVER (PARTITION BY namespace, run_id, topic, entity_id ORDER BY sequence) + 1 AS gap_start,
    sequence - 1 AS gap_end, sequence - gap_start AS missing
FROM parsed_events
QUALIFY missing > 0
