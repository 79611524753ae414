-- uses: dim_players, match_definitions, manifest_outcomes, gameplay
SELECT namespace, run_id, match_id, p.player_id, player_match_key, d.server_id, region, map, started_at,
    count(*) FILTER (g.player_id = p.player_id AND event_type = 'player_eliminated') AS kills,
    coalesce(sum(g.damage) FILTER (g.player_id = p.player_id), 0)::BIGINT AS damage,
    coalesce(min(g.placement) FILTER (victim_id = p.player_id), max(if(expected_placement = 1, 1, NULL))) AS placement,
    expected_kills, expected_damage, expected_placement,
    max(event_time) FILTER (g.player_id = p.player_id) AS source_last_event_at,
    max(g.processed_at) FILTER (g.player_id = p.player_id) AS processed_at
FROM dim_players AS p
JOIN match_definitions AS d USING (namespace, run_id, match_id)
LEFT JOIN manifest_outcomes USING (namespace, run_id, match_id, player_id)
LEFT JOIN gameplay AS g USING (namespace, run_id, match_id)
GROUP BY ALL
