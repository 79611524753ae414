-- uses: current_manifests, match_definitions
SELECT namespace, run_id, match_id, o.player_id, o.kills AS expected_kills, o.damage AS expected_damage,
    o.placement AS expected_placement, coalesce(list_contains(players, o.player_id), false) AS on_roster
FROM (SELECT *, unnest(outcomes) AS o FROM current_manifests)
LEFT JOIN match_definitions USING (namespace, run_id, match_id)
