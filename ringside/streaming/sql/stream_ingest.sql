-- uses: new_facts
SELECT * EXCLUDE (processed_at) FROM raw_events UNION ALL BY NAME FROM new_facts
