-- uses: player_match_facts, match_status
SELECT run_id, match_id, player_id,
    row_number() OVER (PARTITION BY run_id, match_id ORDER BY placement NULLS LAST, player_id)::INT AS position,
    placement, kills, damage, if(status = 'running', 'PROVISIONAL', upper(status)) AS badge
FROM player_match_facts JOIN match_status USING (namespace, run_id, match_id)
WHERE namespace = 'live'
