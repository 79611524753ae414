-- uses: match_leaderboard_of_backfilled_events
SELECT namespace, run_id, match_id, player_id, status, kills, damage, placement, wins, score, rank
FROM match_leaderboard_of_backfilled_events
