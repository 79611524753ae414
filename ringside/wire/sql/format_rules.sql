-- The event format as one row per value: whose it is, its path, its JSON type and its bounds.
-- Bounds apply to a number's value and to the length of a text or an array.
FROM (VALUES
    ('.*', '$', 'object', 13, 14),
    ('.*', '$.event_id', 'text', 1, NULL),
    ('.*', '$.run_id', 'text', 1, NULL),
    ('.*', '$.producer_id', 'text', 1, NULL),
    ('.*', '$.match_id', 'text', 1, NULL),
    ('.*', '$.server_id', 'text', 1, NULL),
    ('.*', '$.schema_version', 'int', 1, 1),
    ('.*', '$.simulated', 'flag', 1, 1),
    ('.*', '$.sequence', 'int', 1, NULL),
    ('.*', '$.simulation_elapsed_seconds', 'number', 0, NULL),
    ('.*', '$.event_time', 'text', NULL, NULL),
    ('.*', '$.emitted_at', 'text', NULL, NULL),
    ('.*', '$.event_type', 'text', NULL, NULL),
    ('.*', '$.player_id', 'text', NULL, NULL),
    ('match_.*|zone_changed|server_sample', '$.player_id', 'null', NULL, NULL),
    ('match_created', '$.payload', 'object', 4, 4),
    ('match_created', '$.payload.players', 'array', 2, 100),
    ('match_created', '$.payload.players[]', 'text', NULL, NULL),
    ('match_created', '$.payload.region', 'text', NULL, NULL),
    ('match_created', '$.payload.map', 'text', NULL, NULL),
    ('match_created', '$.payload.duration_seconds', 'int', 10, 600),
    ('match_started', '$.payload', 'object', 1, 1),
    ('match_started', '$.payload.alive', 'int', 2, 100),
    ('zone_changed', '$.payload', 'object', 2, 2),
    ('zone_changed', '$.payload.phase', 'int', 1, 10),
    ('zone_changed', '$.payload.radius_m', 'positive', NULL, NULL),
    ('match_finished', '$.payload', 'object', 4, 4),
    ('match_finished', '$.payload.outcomes', 'array', 2, 100),
    ('match_finished', '$.payload.outcomes[]', 'object', 4, 4),
    ('match_finished', '$.payload.outcomes[].player_id', 'text', NULL, NULL),
    ('match_finished', '$.payload.outcomes[].kills', 'int', 0, NULL),
    ('match_finished', '$.payload.outcomes[].damage', 'int', 0, NULL),
    ('match_finished', '$.payload.outcomes[].placement', 'int', 1, 100),
    ('match_finished', '$.payload.expected_gameplay_count', 'int', 1, NULL),
    ('match_finished', '$.payload.gameplay_sequence_max', 'int', 1, NULL),
    ('match_finished', '$.payload.expected_event_ids', 'array', 1, NULL),
    ('match_finished', '$.payload.expected_event_ids[]', 'text', NULL, NULL),
    ('damage_dealt', '$.payload', 'object', 4, 4),
    ('damage_dealt', '$.payload.victim_id', 'text', NULL, NULL),
    ('damage_dealt', '$.payload.damage', 'int', 1, 100),
    ('damage_dealt', '$.payload.health_before', 'int', 1, 100),
    ('damage_dealt', '$.payload.health_after', 'int', 0, 99),
    ('player_eliminated', '$.payload', 'object', 3, 3),
    ('player_eliminated', '$.payload.victim_id', 'text', NULL, NULL),
    ('player_eliminated', '$.payload.placement', 'int', 2, 100),
    ('player_eliminated', '$.payload.alive', 'int', 1, 99),
    ('player_position_sample', '$.payload', 'object', 3, 3),
    ('player_position_sample', '$.payload.x', 'number', 0, 1000),
    ('player_position_sample', '$.payload.y', 'number', 0, 1000),
    ('player_position_sample', '$.payload.alive', 'int', 1, 100),
    ('player_(dis|re)?connected', '$.payload', 'object', 2, 2),
    ('player_(dis|re)?connected', '$.payload.session_id', 'text', NULL, NULL),
    ('player_(dis|re)?connected', '$.payload.connected', 'flag', NULL, NULL),
    ('server_sample', '$.payload', 'object', 9, 9),
    ('server_sample', '$.payload.cpu_pct', 'number', 0, 100),
    ('server_sample', '$.payload.memory_pct', 'number', 0, 100),
    ('server_sample', '$.payload.latency_ms', 'array', 1, 100),
    ('server_sample', '$.payload.latency_ms[]', 'number', NULL, NULL),
    ('server_sample', '$.payload.packets_sent', 'int', 1, NULL),
    ('server_sample', '$.payload.packets_lost', 'int', 0, NULL),
    ('server_sample', '$.payload.tick_ms', 'positive', NULL, NULL),
    ('server_sample', '$.payload.target_tick_ms', 'positive', NULL, NULL),
    ('server_sample', '$.payload.online_players', 'int', 0, 300),
    ('server_sample', '$.payload.incident', 'flag', NULL, NULL)
) AS rules (event_types, path, kind, low, high)
