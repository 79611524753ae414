-- uses: player_match_facts
SELECT namespace, run_id, match_id, placement, count(*) AS player_count,
    list(player_id ORDER BY player_id) AS player_ids
FROM player_match_facts
GROUP BY ALL
HAVING count(placement) > 1
