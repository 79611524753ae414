-- uses: match_leaderboard, server_health
SELECT run_id, coalesce(sum(kills), 0)::BIGINT AS eliminations, coalesce(sum(damage), 0)::BIGINT AS damage,
    count(*) FILTER (wins = 1) AS winners, avg(wins) FILTER (completed_eligible_matches = 1) AS win_rate,
    count(DISTINCT match_id) AS matches, count(DISTINCT match_id) FILTER (status = 'running') AS running_matches,
    count(DISTINCT match_id) FILTER (completed_eligible_matches = 1) AS completed_matches,
    (SELECT count(*) FROM server_health AS h WHERE h.namespace = 'live' AND h.run_id = runs.run_id AND incident)
        AS incident_windows
FROM (SELECT DISTINCT namespace, run_id FROM raw_events WHERE namespace = 'live') AS runs
LEFT JOIN match_leaderboard USING (namespace, run_id)
GROUP BY run_id
