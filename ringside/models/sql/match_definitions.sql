-- uses: curated_events
SELECT namespace, run_id, match_id, server_id, payload ->> 'region' AS region, payload ->> 'map' AS map,
    payload ->> '$.players[*]' AS players, event_time AS started_at
FROM curated_events
WHERE event_type = 'match_created'
QUALIFY row_number() OVER (PARTITION BY namespace, run_id, match_id ORDER BY sequence DESC, event_id) = 1
