-- uses: overall_player_ranking
SELECT namespace, run_id, player_id, matches, kills, damage, wins, score, rank FROM overall_player_ranking
