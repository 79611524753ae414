-- Walks down from the survivors, which never reaches anyone in or below a cycle.
-- uses: gameplay
WITH RECURSIVE eliminations AS (
    FROM gameplay WHERE event_type = 'player_eliminated'
), killers AS (
    FROM (SELECT DISTINCT namespace, run_id, match_id, unnest([player_id, victim_id]) AS player_id FROM eliminations)
    LEFT JOIN (
        SELECT namespace, run_id, match_id, victim_id AS player_id,
            first(e.player_id ORDER BY sequence, event_id) AS killer_id
        FROM eliminations AS e
        GROUP BY 1, 2, 3, 4
    ) USING (namespace, run_id, match_id, player_id)
), walk AS (
    SELECT namespace, run_id, match_id, player_id, player_id AS survivor_id, 0 AS depth FROM killers
    WHERE killer_id IS NULL
    UNION ALL
    SELECT namespace, run_id, match_id, killers.player_id, survivor_id, depth + 1
    FROM walk JOIN killers USING (namespace, run_id, match_id)
    WHERE killer_id = walk.player_id
)
FROM killers LEFT JOIN walk USING (namespace, run_id, match_id, player_id)
