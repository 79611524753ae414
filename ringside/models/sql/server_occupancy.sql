-- uses: current_sessions
SELECT namespace, run_id, server_id, count(*) AS sessions, count(*) FILTER (connected) AS current_connections,
    count(DISTINCT player_id) FILTER (connected) AS current_online_players
FROM current_sessions
GROUP BY ALL
