-- uses: run_kpis, run_freshness
FROM (
    SELECT run_id, eliminations, damage, completed_matches AS eligible_matches, winners, win_rate, running_matches,
        completed_matches AS reconciled_matches
    FROM run_kpis
) UNPIVOT INCLUDE NULLS (value FOR chart IN (COLUMNS(* EXCLUDE (run_id))))
UNION ALL SELECT run_id, 'data_age_seconds', data_age_seconds FROM run_freshness WHERE namespace = 'live'
