-- uses: outcome_totals, current_sessions
WITH runs AS (
    SELECT namespace, run_id,
        list_sort(list(DISTINCT topic)) = ['gameplay.v1', 'match.v1', 'server.v1', 'session.v1'] AS topics_ok
    FROM raw_events
    GROUP BY ALL
), counted AS (
    SELECT namespace, run_id, topics_ok, count(match_id) AS matches,
        count(*) FILTER (status IN ('running', 'provisional')) AS unfinished_matches,
        count(*) FILTER (placements != players OR winners != 1 OR kills != players - 1 OR damage != 100 * (players - 1))
            AS bad_matches
    FROM runs LEFT JOIN outcome_totals USING (namespace, run_id)
    GROUP BY ALL
)
SELECT counted.*, coalesce(connections, 0) AS open_sessions,
    topics_ok AND matches >= 1 AND unfinished_matches = 0 AND bad_matches = 0 AND open_sessions = 0 AS passed
FROM counted LEFT JOIN (
    SELECT namespace, run_id, count(*) AS connections FROM current_sessions WHERE connected GROUP BY ALL
) USING (namespace, run_id)
