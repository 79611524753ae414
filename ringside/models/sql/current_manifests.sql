-- uses: curated_events
SELECT namespace, run_id, match_id, event_time AS finished_at, unnest(from_json(payload, '{
    "expected_gameplay_count": "BIGINT", "gameplay_sequence_max": "BIGINT", "expected_event_ids": ["VARCHAR"],
    "outcomes": [{"player_id": "VARCHAR", "kills": "BIGINT", "damage": "BIGINT", "placement": "INT"}]}'))
FROM (
    FROM curated_events
    WHERE event_type = 'match_finished'
    QUALIFY row_number() OVER (PARTITION BY namespace, run_id, match_id ORDER BY sequence DESC, event_id) = 1
)
