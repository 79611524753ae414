-- The facts after the outstanding reconciliations of all resumed batches.
-- uses: resumed_batches, admitted_events
WITH due AS (SELECT run_id FROM resumed_batches WHERE resumed_at IN ('archive', 'reconcile'))
FROM admitted_events WHERE namespace = 'live' AND run_id IN (FROM due)
UNION ALL FROM raw_events WHERE NOT (namespace = 'live' AND run_id IN (FROM due))
