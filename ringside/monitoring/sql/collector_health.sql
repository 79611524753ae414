-- uses: consumer_lag, checkpoint_health, store_gauges
WITH last_poll AS (
    SELECT max(polled_at) FROM (SELECT polled_at FROM offset_polls UNION ALL SELECT polled_at FROM checkpoint_polls)
)
SELECT polled_at AS sampled_at, 'broker' AS dependency, topic || '/' || partition_id AS target,
    unnest(['committed_lag', 'broker_end_offset']) AS metric, unnest([committed_lag, end_offset])::DOUBLE AS value
FROM consumer_lag WHERE committed_lag IS NOT NULL
UNION ALL SELECT polled_at, 'broker', '', 'dependency_up', (count(committed_lag) = count(*))::INT
FROM consumer_lag GROUP BY polled_at
UNION ALL SELECT polled_at, 'processor', cluster_name, metric, value
FROM (SELECT polled_at, cluster_name, COLUMNS('^(dependency|checkpoint)_')::DOUBLE FROM checkpoint_health)
UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (polled_at, cluster_name))))
UNION ALL SELECT (FROM last_poll), 'store', '', metric, value FROM store_gauges
UNION ALL SELECT (FROM last_poll), unnest(['store', 'monitor']), '', 'dependency_up', 1
