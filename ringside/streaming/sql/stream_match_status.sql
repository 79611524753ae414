-- uses: match_status
SELECT namespace, run_id, match_id, status, actual_gameplay_count, matched_ids, matched_players, expected_gameplay_count
FROM match_status
