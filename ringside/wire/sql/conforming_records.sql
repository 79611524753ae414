-- The positions of records in which a rule allows every value and no member is missing.
-- uses: wire_texts, format_rules
WITH nodes AS (
    SELECT topic, partition_id, kafka_offset, document ->> 'event_type' AS event_type,
        regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g') AS path,
        CASE node.type
            WHEN 'OBJECT' THEN len(json_keys(node.value))
            WHEN 'ARRAY' THEN json_array_length(node.value)
            WHEN 'VARCHAR' THEN length(node.value ->> '$')
            WHEN 'BOOLEAN' THEN (node.value::VARCHAR = 'true')::INT
            ELSE TRY_CAST(node.value::VARCHAR AS DOUBLE)
        END AS size,
        CASE
            WHEN node.type IN ('OBJECT', 'ARRAY', 'NULL') THEN [lower(node.type)]
            WHEN node.type = 'VARCHAR' THEN ['text']
            WHEN node.type = 'BOOLEAN' THEN ['flag']
            ELSE ['number', if(size > 0, 'positive', ''),
                if(node.type != 'DOUBLE' AND TRY_CAST(node.value::VARCHAR AS BIGINT) IS NOT NULL, 'int', '')]
        END AS kinds,
        if(json_exists(document, 'player_id'), len(json_keys(document)) = 14,
            regexp_full_match(event_type, 'match_.*|zone_changed|server_sample')) AS whole
    FROM wire_texts, json_tree(document) AS node
)
SELECT topic, partition_id, kafka_offset
FROM nodes
GROUP BY ALL
HAVING bool_and(whole IS TRUE AND EXISTS (
    FROM format_rules AS r
    WHERE r.path = nodes.path AND regexp_full_match(event_type, event_types) AND list_contains(kinds, kind)
        AND (low IS NULL OR size >= low) AND (high IS NULL OR size <= high)
))
