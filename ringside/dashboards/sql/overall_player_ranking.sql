-- uses: match_leaderboard
SELECT *, row_number() OVER (PARTITION BY namespace, run_id ORDER BY score DESC, wins DESC, kills DESC, player_id)
    AS rank
FROM (
    SELECT namespace, run_id, player_id, count(*) AS matches,
        sum(completed_eligible_matches)::BIGINT AS eligible_matches,
        sum(COLUMNS(['kills', 'damage', 'wins', 'score']))::BIGINT,
        avg(wins) FILTER (completed_eligible_matches = 1) AS win_rate,
        avg(placement) FILTER (completed_eligible_matches = 1) AS average_placement,
        if(eligible_matches < matches, 'PROVISIONAL', upper(min(status))) AS badge
    FROM match_leaderboard
    GROUP BY namespace, run_id, player_id
)
