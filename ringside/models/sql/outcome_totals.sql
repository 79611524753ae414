-- uses: player_match_facts, match_status
SELECT namespace, run_id, match_id, status, count(*) AS players, count(*) FILTER (placement = 1) AS winners,
    count(DISTINCT placement) AS placements, sum(kills)::BIGINT AS kills, sum(damage)::BIGINT AS damage
FROM player_match_facts JOIN match_status USING (namespace, run_id, match_id)
GROUP BY ALL
