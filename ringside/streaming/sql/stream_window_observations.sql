-- uses: first_arrivals
SELECT namespace, run_id, server_id, window_end, greatest(sample_count, streamed) AS sample_count
FROM window_observations FULL JOIN (
    SELECT namespace, run_id, document ->> 'server_id' AS server_id,
        time_bucket(INTERVAL 10 SECOND, event_time) + INTERVAL 10 SECOND AS window_end, count(*) AS streamed
    FROM first_arrivals
    WHERE event_type = 'server_sample' AND NOT excessively_late
    GROUP BY ALL
) USING (namespace, run_id, server_id, window_end)
