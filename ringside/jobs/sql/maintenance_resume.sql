-- uses: resumed_batches, quality_suite_of_resumed_events
SELECT * EXCLUDE (lacks_facts), CASE
    WHEN status_before = 'success' OR resumed_at IN ('export', 'finish') THEN 'success'
    WHEN run_id IS NULL OR lacks_facts OR EXISTS (FROM quality_suite_of_resumed_events WHERE NOT passed) THEN 'failed'
    ELSE 'success'
END AS status_after
FROM resumed_batches
