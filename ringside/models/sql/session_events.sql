-- uses: curated_events
SELECT *, payload ->> 'session_id' AS session_id, (payload ->> 'connected')::BOOLEAN AS connected,
    time_bucket(INTERVAL 10 SECOND, event_time) AS window_start
FROM curated_events
WHERE topic = 'session.v1'
