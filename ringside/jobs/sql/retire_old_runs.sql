SELECT namespace, run_id, state, if(state = 'retired', facts, 0) AS archived_rows,
    facts - archived_rows AS rows_after_removal, facts AS rows_after_restore
FROM (
    SELECT namespace, run_id, count(*) AS facts,
        CASE
            WHEN max(processed_at) >= (SELECT max(processed_at) FROM raw_events) - INTERVAL 24 HOUR THEN 'recent'
            WHEN bool_or(excessively_late AND corrected_at IS NULL) THEN 'pending_late'
            ELSE 'retired'
        END AS state
    FROM raw_events
    GROUP BY namespace, run_id
)
