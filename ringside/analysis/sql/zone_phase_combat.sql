-- uses: curated_events, gameplay
SELECT namespace, run_id, match_id, coalesce(zone, 0) AS phase, count(damage) AS hits,
    coalesce(sum(damage), 0)::BIGINT AS damage, count(placement) AS eliminations, count(DISTINCT player_id) AS attackers
FROM gameplay ASOF LEFT JOIN (
    SELECT namespace, run_id, match_id, event_time,
        first((payload ->> 'phase')::INT ORDER BY sequence DESC, event_id) AS zone
    FROM curated_events
    WHERE event_type = 'zone_changed'
    GROUP BY ALL
) USING (namespace, run_id, match_id, event_time)
WHERE event_type != 'player_position_sample'
GROUP BY ALL
