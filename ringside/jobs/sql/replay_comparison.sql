-- uses: match_leaderboard
WITH runs AS (
    SELECT namespace, run_id, count(*) AS events FROM raw_events GROUP BY ALL
), replays AS (
    SELECT r.namespace, r.run_id, r.events AS replay_events, coalesce(l.events, 0) AS live_events
    FROM runs AS r LEFT JOIN runs AS l ON l.namespace = 'live' AND l.run_id = r.run_id
    WHERE starts_with(r.namespace, 'replay-')
), results AS (
    SELECT namespace, run_id, match_id, player_id, [kills, damage, coalesce(placement, 0), score, wins] AS result
    FROM match_leaderboard
), originals AS (
    SELECT replays.namespace, run_id, match_id, player_id, result AS original
    FROM replays JOIN results USING (run_id)
    WHERE results.namespace = 'live'
)
SELECT namespace, run_id, replay_events, live_events, count(result) FILTER (original IS NULL) AS only_replay,
    count(original) FILTER (result IS NULL) AS only_live, count(*) FILTER (result != original) AS differing,
    replay_events = live_events AND only_replay + only_live + differing = 0 AS equivalent
FROM results
FULL JOIN originals USING (namespace, run_id, match_id, player_id)
RIGHT JOIN replays USING (namespace, run_id)
GROUP BY 1, 2, 3, 4
