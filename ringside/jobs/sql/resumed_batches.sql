SELECT *, resumed_at = 'archive'
    AND run_id NOT IN (SELECT run_id FROM raw_events WHERE namespace = 'live') AS lacks_facts
FROM (
    SELECT batch_id, if(json_type(d, 'run_id') = 'VARCHAR', d ->> 'run_id', NULL) AS run_id, status AS status_before,
        CASE
        WHEN status = 'success' OR run_id IS NULL THEN NULL
        WHEN (d ->> 'archive') IS NULL THEN 'archive'
        WHEN (d ->> 'reconcile') IS NULL THEN 'reconcile'
        WHEN (d -> '$.models.returncode')::VARCHAR IS DISTINCT FROM '0' THEN 'models'
        WHEN (d ->> 'export') IS NULL THEN 'export'
        ELSE 'finish'
    END AS resumed_at
    FROM (SELECT *, TRY_CAST(details AS JSON) AS d FROM batch_runs)
)
