-- uses: run_freshness, match_status
SELECT namespace, run_id, match_id, status, actual_gameplay_count, matched_ids, expected_gameplay_count,
    source_last_event_at, f.processed_at, pending_late
FROM run_freshness AS f LEFT JOIN match_status USING (namespace, run_id)
WHERE is_latest
