-- uses: curated_events, match_definitions, match_manifests, player_match_facts
WITH seen AS (
    SELECT namespace, run_id, match_id, coalesce(list(event_id) FILTER (topic = 'gameplay.v1'), []) AS ids,
        max(sequence) FILTER (topic = 'gameplay.v1') AS sequence_max,
        count(corrected_at) > 0 AS corrected, max(processed_at) AS processed_at
    FROM curated_events
    GROUP BY ALL
), agreeing AS (
    SELECT namespace, run_id, match_id,
        count(*) FILTER (kills = expected_kills AND damage = expected_damage AND placement = expected_placement)
            AS matched_players
    FROM player_match_facts
    GROUP BY ALL
)
SELECT namespace, run_id, match_id, expected_gameplay_count, gameplay_sequence_max,
    len(ids) AS actual_gameplay_count, sequence_max,
    coalesce(len(list_intersect(ids, expected_event_ids)), 0) AS matched_ids, matched_players, corrected, processed_at,
    CASE
        WHEN outcome_count IS NULL THEN 'running'
        WHEN [len(ids), matched_ids, sequence_max, matched_players]
            IS DISTINCT FROM [expected_gameplay_count, len(ids), gameplay_sequence_max, len(players)] THEN 'provisional'
        WHEN corrected THEN 'corrected'
        ELSE 'final'
    END AS status
FROM match_definitions
JOIN seen USING (namespace, run_id, match_id)
JOIN agreeing USING (namespace, run_id, match_id)
LEFT JOIN match_manifests USING (namespace, run_id, match_id)
