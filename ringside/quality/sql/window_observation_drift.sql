-- uses: server_windows
SELECT namespace, run_id, server_id, window_end, o.sample_count AS observed_count,
    coalesce(w.sample_count, 0) AS canonical_count,
    if(observed_count IS NULL, 'unobserved', if(observed_count < canonical_count, 'under', 'over')) AS drift
FROM window_observations AS o
FULL JOIN (SELECT *, window_start + INTERVAL 10 SECOND AS window_end FROM server_windows) AS w
    USING (namespace, run_id, server_id, window_end)
WHERE observed_count IS DISTINCT FROM canonical_count
