-- uses: match_status, match_definitions, reconcile_late_events
SELECT namespace, run_id, match_id, s.expected_gameplay_count - s.matched_ids AS missing_ids,
    actual_gameplay_count - s.matched_ids AS undeclared_facts,
    coalesce(sequence_max = gameplay_sequence_max, false) AS sequence_ok,
    len(players) - matched_players AS unmatched_players,
    late_rows_corrected AS pending_late, status_after = 'corrected' AS fixed_by_reconcile
FROM match_status AS s
JOIN match_definitions USING (namespace, run_id, match_id)
JOIN reconcile_late_events USING (namespace, run_id, match_id)
WHERE status = 'provisional'
