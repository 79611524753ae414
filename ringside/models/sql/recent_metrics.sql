SELECT sampled_at, metric, labels, value, max(sampled_at) OVER () AS mart_updated_at
FROM metric_samples
QUALIFY sampled_at > mart_updated_at - INTERVAL 1 HOUR
