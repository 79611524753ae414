SELECT run_id FROM raw_events WHERE namespace = 'live' ORDER BY processed_at DESC, run_id LIMIT 1
