-- uses: outcome_totals
SELECT namespace, run_id, match_id, rule, players, winners, placements, kills, damage
FROM (
    SELECT *, 'one_winner' AS rule FROM outcome_totals WHERE winners != 1
    UNION ALL
    SELECT *, 'reconciled_totals' FROM outcome_totals
    WHERE [kills, damage, placements] != [players - 1, 100 * (players - 1), players]
)
WHERE status IN ('final', 'corrected')
