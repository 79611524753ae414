-- uses: parsed_events
SELECT run_id, event_id, 'replay-audit' AS namespace, topic,
    'replay-audit:' || run_id || ':' || if(topic IN ('session.v1', 'server.v1'), server_id, match_id) AS record_key,
    event_time, replayed_at AS emitted_at,
    regexp_replace(json(envelope)::VARCHAR, '"emitted_at":"[^"]*"',
        '"emitted_at":"' || strftime(timezone('UTC', replayed_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00"') AS body
FROM (SELECT *, max(processed_at) OVER () + INTERVAL 1 HOUR AS replayed_at FROM parsed_events) AS stored
WHERE stored.namespace = 'live' AND 'replay-audit' NOT IN (SELECT namespace FROM raw_events)
