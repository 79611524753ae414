-- uses: match_leaderboard
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY rank, match_id)::INT AS position, rank, player_id,
    match_id,
    kills, wins, score, damage, placement, placement / nullif(completed_eligible_matches, 0) AS average_placement,
    status, processed_at
FROM match_leaderboard
WHERE namespace = 'live'
QUALIFY position <= 100
