-- uses: curated_events
SELECT namespace, run_id, match_id, time_bucket(INTERVAL 10 SECOND, event_time) AS window_start,
    min((payload ->> 'alive')::INT) AS alive_players, count(payload ->> 'victim_id') AS eliminations,
    max(processed_at) AS processed_at
FROM curated_events
WHERE json_exists(payload, 'alive')
GROUP BY ALL
