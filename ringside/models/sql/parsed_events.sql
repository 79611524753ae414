-- All stored facts, pending ones included, with their envelopes opened.
SELECT *, excessively_late AND corrected_at IS NULL AS pending,
    envelope ->> 'event_type' AS event_type,
    envelope ->> 'match_id' AS match_id,
    envelope ->> 'server_id' AS server_id,
    envelope ->> 'player_id' AS player_id,
    (envelope ->> 'sequence')::BIGINT AS sequence,
    (envelope ->> 'event_time')::TIMESTAMPTZ AS event_time,
    (envelope ->> 'emitted_at')::TIMESTAMPTZ AS emitted_at,
    envelope ->> 'payload' AS payload
FROM raw_events
