-- uses: current_manifests
SELECT * EXCLUDE (outcomes), len(outcomes)::INT AS outcome_count FROM current_manifests
