-- uses: reliability_readings
SELECT metric, count(*) AS instants, first(value ORDER BY sampled_at) AS first_value, max(value) AS peak_value,
    first(sampled_at ORDER BY value DESC, sampled_at) AS peak_at, last(value ORDER BY sampled_at) AS last_value
FROM reliability_readings
GROUP BY metric
