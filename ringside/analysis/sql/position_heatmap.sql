-- uses: gameplay, match_definitions
SELECT map, least(floor(x / 50), 19)::INT AS cell_x, least(floor(y / 50), 19)::INT AS cell_y, count(*) AS samples,
    count(DISTINCT player_id) AS players, count(*) / sum(count(*)) OVER (PARTITION BY map) AS share
FROM gameplay JOIN match_definitions USING (namespace, run_id, match_id)
WHERE namespace = 'live' AND event_type = 'player_position_sample'
GROUP BY map, cell_x, cell_y
