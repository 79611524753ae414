SELECT scraped_at AS sampled_at, series,
    to_json(map_from_entries(list_sort(map_entries(scrapes.labels::JSON::MAP(VARCHAR, VARCHAR)))))::VARCHAR AS labels,
    max(value) AS value
FROM scrape_samples AS scrapes
WHERE isfinite(value)
GROUP BY 1, 2, 3
