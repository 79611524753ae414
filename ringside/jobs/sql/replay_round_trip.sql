-- Stored events are valid, so a reconciled replay holds every event of its run, with none pending.
-- uses: match_leaderboard, match_leaderboard_of_admitted_events
SELECT run_id, archived, archived AS ingested, count(b.rank) AS original_players, count(a.rank) AS replayed_players,
    count(*) FILTER (
        [b.kills, b.damage, b.placement, b.score, b.wins] IS DISTINCT
        FROM [a.kills, a.damage, a.placement, a.score, a.wins]
    ) AS differing,
    differing = 0 AS equivalent
FROM match_leaderboard AS b
FULL JOIN match_leaderboard_of_admitted_events AS a USING (namespace, run_id, match_id, player_id)
RIGHT JOIN (
    SELECT namespace, run_id, count(*) AS archived FROM raw_events WHERE namespace = 'live' GROUP BY ALL
) USING (namespace, run_id)
GROUP BY run_id, archived
