-- uses: player_match_facts, match_status
SELECT p.*, status
FROM player_match_facts AS p JOIN match_status USING (namespace, run_id, match_id)
WHERE status IN ('final', 'corrected')
