-- uses: gameplay
SELECT namespace, run_id, event_id, match_id, victim_id, event_type, sequence,
    coalesce(lag(health_after IGNORE NULLS) OVER (
        PARTITION BY namespace, run_id, match_id, victim_id ORDER BY sequence, event_id
    ), 100) AS expected_health,
    if(event_type = 'damage_dealt', health_before, 0) AS stated_health
FROM gameplay
WHERE event_type != 'player_position_sample'
QUALIFY expected_health != stated_health
