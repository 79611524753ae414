-- uses: player_match_facts, match_status
SELECT *, row_number() OVER (
    PARTITION BY namespace, run_id, match_id ORDER BY score DESC, wins DESC, kills DESC, player_id
)::INT AS rank
FROM (
    SELECT namespace, run_id, match_id, player_id, region, map, started_at, kills, damage, p.placement, p.processed_at,
        status,
        (status IN ('final', 'corrected'))::INT AS completed_eligible_matches,
        if(p.placement = 1, completed_eligible_matches, 0) AS wins,
        kills * coalesce((SELECT kill_points FROM score_settings WHERE singleton), 1) + coalesce(points, 0) AS score
    FROM player_match_facts AS p
    JOIN match_status USING (namespace, run_id, match_id)
    LEFT JOIN placement_points USING (placement)
)
