-- uses: pinned_run, quality_suite_of_maintained_events, exported_rows_of_maintained_events
WITH pinned AS (
    FROM raw_events WHERE namespace = 'live' AND run_id IN (FROM pinned_run)
), steps (step_number, step, amount) AS (
    SELECT 1, 'start', NULL
    UNION ALL SELECT 2, 'archive', count(*) FROM pinned
    UNION ALL SELECT 3, 'reconcile', count(*) FROM pinned WHERE excessively_late AND corrected_at IS NULL
    UNION ALL SELECT 4, 'models', count(*) FROM quality_suite_of_maintained_events WHERE NOT passed
    UNION ALL SELECT 5, 'export', count(*) FROM exported_rows_of_maintained_events
        WHERE run_id IS NULL OR run_id IN (FROM pinned_run)
    UNION ALL SELECT 6, 'finish', NULL
), judged AS (
    SELECT *, (FROM pinned_run) AS run_id,
        if(EXISTS (FROM pinned_run), (SELECT step_number FROM steps WHERE step = 'models' AND amount > 0), 1)
            AS failed_at
    FROM steps
)
SELECT step_number, step, run_id,
    CASE WHEN step_number = failed_at THEN 'failed' WHEN step_number > failed_at THEN 'skipped' ELSE 'done' END
        AS state,
    if(state = 'skipped', NULL, amount) AS amount, if(failed_at IS NULL, 'success', 'failed') AS batch_status
FROM judged
