-- uses: parsed_events, match_status, match_status_of_admitted_events
SELECT namespace, run_id, match_id, coalesce(changed, 0) AS late_rows_corrected,
    earlier.status AS status_before, later.status AS status_after, later.matched_ids, later.expected_gameplay_count
FROM match_status_of_admitted_events AS later
FULL JOIN (
    SELECT namespace, run_id, match_id, count(*) AS changed FROM parsed_events WHERE pending GROUP BY ALL
) USING (namespace, run_id, match_id)
LEFT JOIN match_status AS earlier USING (namespace, run_id, match_id)
