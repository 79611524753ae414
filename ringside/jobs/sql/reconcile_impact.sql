-- uses: match_leaderboard, match_leaderboard_of_admitted_events
SELECT namespace, run_id, match_id, player_id,
    b.kills AS kills_before, a.kills AS kills_after, b.damage AS damage_before, a.damage AS damage_after,
    b.placement AS placement_before, a.placement AS placement_after, b.wins AS wins_before, a.wins AS wins_after,
    b.score AS score_before, a.score AS score_after, b.rank AS rank_before, a.rank AS rank_after
FROM match_leaderboard AS b
FULL JOIN match_leaderboard_of_admitted_events AS a USING (namespace, run_id, match_id, player_id)
WHERE [b.kills, b.damage, b.placement, b.wins, b.score, b.rank]
    IS DISTINCT FROM [a.kills, a.damage, a.placement, a.wins, a.score, a.rank]
