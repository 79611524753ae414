-- uses: run_violations, maintenance_batch_of_kept_events
SELECT namespace, run_id, coalesce(names, []) AS failed_tests, coalesce(violations, 0) AS failures,
    if(failures = 0, 'kept', 'quarantined') AS verdict, row_count, batch_status, amount AS exported_rows
FROM (SELECT namespace, run_id, count(*) AS row_count FROM raw_events GROUP BY ALL)
LEFT JOIN (
    SELECT namespace, run_id, list_sort(list(DISTINCT test_name)) AS names, count(*) AS violations
    FROM run_violations GROUP BY ALL
) USING (namespace, run_id)
LEFT JOIN (
    SELECT 'live' AS namespace, * FROM maintenance_batch_of_kept_events WHERE step = 'export'
) USING (namespace, run_id)
