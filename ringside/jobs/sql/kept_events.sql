-- uses: run_violations
FROM raw_events ANTI JOIN run_violations USING (namespace, run_id)
