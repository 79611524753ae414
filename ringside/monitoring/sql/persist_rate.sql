-- uses: scraped_readings
SELECT sampled_at, labels, greatest(
    list_sum([if(vals[i + 1] < vals[i], vals[i + 1], vals[i + 1] - vals[i]) FOR i IN range(1, len(vals))])
    / ((epoch_us(sampled_at) - epoch_us(first_at)) / 1e6), 0) AS events_per_second
FROM (
    SELECT *, list(value) OVER last_minute AS vals, min(sampled_at) OVER last_minute AS first_at
    FROM scraped_readings
    WHERE series = 'exporter_canonical_events'
    WINDOW last_minute AS (PARTITION BY labels ORDER BY epoch_us(sampled_at) RANGE 59999999 PRECEDING)
)
WHERE len(vals) >= 2
