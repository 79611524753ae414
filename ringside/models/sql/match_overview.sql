-- uses: match_definitions, match_manifests, match_status
SELECT namespace, run_id, match_id, region, map, server_id, started_at, finished_at, status, actual_gameplay_count,
    matched_ids, s.expected_gameplay_count, matched_ids / nullif(s.expected_gameplay_count, 0) AS completeness,
    processed_at
FROM match_definitions
JOIN match_status AS s USING (namespace, run_id, match_id)
LEFT JOIN match_manifests USING (namespace, run_id, match_id)
