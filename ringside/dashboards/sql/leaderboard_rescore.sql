-- uses: match_leaderboard
SELECT namespace, run_id, match_id, player_id, score,
    kills + CASE placement WHEN 1 THEN 10 WHEN 2 THEN 6 WHEN 3 THEN 5 ELSE if(placement <= 10, 2, 0) END
        AS default_score,
    rank,
    row_number() OVER (
        PARTITION BY namespace, run_id, match_id ORDER BY default_score DESC, wins DESC, kills DESC, player_id
    )::INT AS default_rank,
    default_rank - rank AS rank_gain
FROM match_leaderboard
