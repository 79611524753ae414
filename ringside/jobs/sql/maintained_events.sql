-- The facts after the pinned run has been reconciled.
-- uses: pinned_run, admitted_events
FROM admitted_events WHERE namespace = 'live' AND run_id IN (FROM pinned_run)
UNION ALL FROM raw_events WHERE NOT (namespace = 'live' AND run_id IN (FROM pinned_run))
