-- uses: scraped_readings, persist_rate
WITH collected (sampled_at, metric, labels, value) AS (
    SELECT sampled_at, series[10:], labels, value FROM scraped_readings
        WHERE starts_with(series, 'exporter_') AND series != 'exporter_canonical_events'
    UNION ALL SELECT sampled_at, 'scrape_up', labels, value FROM scraped_readings WHERE series = 'up'
    UNION ALL SELECT sampled_at, 'persisted_events_per_second', labels, events_per_second FROM persist_rate
    UNION ALL SELECT sampled_at, 'duplicate_events', '{}', sum(value) FROM scraped_readings
        WHERE series = 'operator_duplicate_events' GROUP BY 1
    UNION ALL SELECT sampled_at, 'producer_deliveries', '{}', sum(value) FROM scraped_readings
        WHERE series = 'producer_delivered_total' GROUP BY 1
    UNION ALL SELECT sampled_at, 'watermark_ms', '{}', min(value) FROM scraped_readings
        WHERE series = 'operator_input_watermark' GROUP BY 1
)
FROM (FROM metric_samples UNION ALL BY NAME FROM collected ANTI JOIN metric_samples USING (sampled_at, metric, labels))
WHERE (sampled_at < (SELECT max(scraped_at) FROM scrape_samples) - INTERVAL 6 HOUR) IS NOT TRUE
