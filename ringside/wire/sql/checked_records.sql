-- Each decoded record with its identity and the first rule that it breaks.
-- uses: wire_texts, wire_decode, conforming_records
WITH opened AS (
    SELECT t.*, d.event_time, c.topic IS NOT NULL AS conforms,
        document ->> 'run_id' AS run_id, document ->> 'event_id' AS event_id, document ->> 'event_type' AS event_type,
        from_json(document -> 'payload', '{"health_before": "INT", "damage": "INT", "health_after": "INT",
            "packets_lost": "BIGINT", "packets_sent": "BIGINT", "latency_ms": ["DOUBLE"], "connected": "BOOLEAN",
            "outcomes": [{"player_id": "VARCHAR", "kills": "BIGINT", "placement": "INT"}],
            "expected_event_ids": ["VARCHAR"],
            "expected_gameplay_count": "BIGINT", "gameplay_sequence_max": "BIGINT"}') AS p
    FROM wire_texts AS t
    JOIN wire_decode AS d USING (topic, partition_id, kafka_offset)
    LEFT JOIN conforming_records AS c USING (topic, partition_id, kafka_offset)
), judged AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(namespace, '[a-zA-Z0-9_-]{1,64}') THEN 'invalid namespace'
        WHEN length(body) > 262144 THEN 'event exceeds 256 KiB'
        WHEN document IS NULL THEN 'malformed json'
        WHEN NOT conforms THEN 'schema validation failed'
        WHEN NOT list_bool_and([regexp_full_match(id, '[a-zA-Z0-9_.-]{1,128}') FOR id IN [run_id, event_id]])
            THEN 'invalid source identity'
        WHEN topic != CASE
            WHEN event_type IN ('damage_dealt', 'player_eliminated', 'player_position_sample') THEN 'gameplay.v1'
            WHEN event_type LIKE '%connected' THEN 'session.v1'
            WHEN event_type = 'server_sample' THEN 'server.v1'
            ELSE 'match.v1' END THEN 'wrong source topic'
        WHEN p.health_before - p.damage != p.health_after THEN 'inconsistent health'
        WHEN p.packets_lost > p.packets_sent THEN 'invalid packet counts'
        WHEN list_min(p.latency_ms) < 0 THEN 'negative latency'
        WHEN p.connected != (event_type != 'player_disconnected') THEN 'invalid session transition payload'
        WHEN list_sort([o.placement FOR o IN p.outcomes]) != generate_series(1, len(p.outcomes))
            OR list_unique([o.player_id FOR o IN p.outcomes]) != len(p.outcomes) THEN 'invalid outcomes'
        WHEN list_sum([o.kills FOR o IN p.outcomes]) != len(p.outcomes) - 1 OR list_unique([
            len(p.expected_event_ids), list_unique(p.expected_event_ids), p.expected_gameplay_count,
            p.gameplay_sequence_max
        ]) > 1 THEN 'invalid manifest'
        WHEN list_count(times) < 2 THEN 'invalid timestamp'
        WHEN list_max(times) > ingested_at + INTERVAL 30 SECOND THEN 'clock ahead by more than 30s'
    END AS reason
    FROM opened
)
SELECT * EXCLUDE (p, times, conforms) REPLACE (if(reason = 'invalid namespace', 'invalid', namespace) AS namespace)
FROM judged
