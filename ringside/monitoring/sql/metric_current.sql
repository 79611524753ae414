-- uses: recent_metrics
SELECT metric, labels, sampled_at, value, (epoch_us(mart_updated_at) - epoch_us(sampled_at)) / 1e6 AS age_seconds,
    age_seconds > 20 AS collection_stale, if(metric = 'checkpoint_age_seconds', value > 60, NULL) AS checkpoint_stale
FROM recent_metrics
QUALIFY sampled_at = max(sampled_at) OVER (PARTITION BY metric, labels)
