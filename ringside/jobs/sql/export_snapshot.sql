-- uses: exported_rows
SELECT name AS source, count(exported_rows.source) AS row_count,
    if(name = 'recent_metrics', NULL, count(DISTINCT run_id)) AS run_count,
    (SELECT max(processed_at) FROM raw_events) AS snapshot_generated_at
FROM unnest(['match_leaderboard', 'match_overview', 'match_timeline', 'server_health', 'run_freshness',
    'recent_metrics'])
    AS sources (name)
LEFT JOIN exported_rows ON exported_rows.source = name
GROUP BY name
