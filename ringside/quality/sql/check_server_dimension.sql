-- uses: dim_servers, server_windows
SELECT namespace, run_id, server_id, if(named IS NULL, 'undefined', 'several_regions') AS problem,
    coalesce(len(named), 0) AS region_count, coalesce(windows, 0) AS window_count, coalesce(named, []) AS regions
FROM (SELECT namespace, run_id, server_id, list(region ORDER BY region) AS named FROM dim_servers GROUP BY ALL)
FULL JOIN (SELECT namespace, run_id, server_id, count(*) AS windows FROM server_windows GROUP BY ALL)
    USING (namespace, run_id, server_id)
WHERE region_count != 1
