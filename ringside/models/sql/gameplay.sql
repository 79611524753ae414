-- uses: curated_events
SELECT *, unnest(from_json(payload, '{"victim_id": "VARCHAR", "damage": "INT", "placement": "INT",
    "health_before": "INT", "health_after": "INT", "x": "DOUBLE", "y": "DOUBLE"}'))
FROM curated_events
WHERE topic = 'gameplay.v1'
