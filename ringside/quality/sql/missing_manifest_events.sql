-- uses: match_manifests, gameplay, parsed_events, checked_records, identified_rejections
SELECT * EXCLUDE (identity), CASE
    WHEN identity IN (SELECT [namespace, run_id, event_id] FROM parsed_events WHERE pending) THEN 'pending_late'
    WHEN identity IN (SELECT [namespace, run_id, event_id] FROM checked_records WHERE reason IS NULL) THEN 'in_backlog'
    WHEN identity IN (SELECT [namespace, run_id, event_id] FROM identified_rejections) THEN 'rejected'
    ELSE 'unknown'
END AS whereabouts
FROM (
    SELECT *, [namespace, run_id, event_id] AS identity FROM (
        SELECT namespace, run_id, match_id, unnest(expected_event_ids) AS event_id FROM match_manifests
        EXCEPT SELECT namespace, run_id, match_id, event_id FROM gameplay
    )
)
