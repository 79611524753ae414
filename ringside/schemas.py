"""Schemas of the stored tables and the keys that identify their rows."""

LIVE_NAMESPACE = "live"
NO_LABELS = "{}"

RUN_KEY = ["namespace", "run_id"]
EVENT_KEY = [*RUN_KEY, "event_id"]
MATCH_KEY = [*RUN_KEY, "match_id"]
PLAYER_MATCH_KEY = [*MATCH_KEY, "player_id"]
SERVER_KEY = [*RUN_KEY, "server_id"]
SESSION_KEY = [*SERVER_KEY, "player_id", "session_id"]
WINDOW_KEY = [*SERVER_KEY, "window_start"]
OBSERVATION_KEY = [*SERVER_KEY, "window_end"]
TOPIC_PARTITION_KEY = ["topic", "partition_id"]
OFFSET_KEY = [*TOPIC_PARTITION_KEY, "kafka_offset"]
ARRIVAL_ORDER = ["ingested_at", *OFFSET_KEY]
REJECTION_KEY = ["namespace", *OFFSET_KEY]
SAMPLE_KEY = ["sampled_at", "metric", "labels"]

INPUT_TABLES = {
    "raw_events": """
        namespace STRING, run_id STRING, event_id STRING, envelope STRING, topic STRING,
        partition_id BIGINT, kafka_offset BIGINT, ingested_at TIMESTAMP, processed_at TIMESTAMP,
        excessively_late BOOLEAN, corrected_at TIMESTAMP""",
    "wire_records": """
        topic STRING, partition_id BIGINT, kafka_offset BIGINT, ingested_at TIMESTAMP,
        record_key BINARY, body BINARY, headers ARRAY<STRUCT<key: STRING, value: BINARY>>""",
    "rejections": """
        namespace STRING, topic STRING, partition_id BIGINT, kafka_offset BIGINT,
        reason STRING, body STRING, processed_at TIMESTAMP""",
    "window_observations": """
        namespace STRING, run_id STRING, server_id STRING, window_end TIMESTAMP, sample_count BIGINT""",
    "metric_samples": "sampled_at TIMESTAMP, metric STRING, labels STRING, value DOUBLE",
    "scrape_samples": "scraped_at TIMESTAMP, series STRING, labels STRING, value DOUBLE",
    "offset_polls": """
        polled_at TIMESTAMP, topic STRING, partition_id BIGINT,
        low_offset BIGINT, end_offset BIGINT, committed_offset BIGINT""",
    "checkpoint_polls": """
        polled_at TIMESTAMP, cluster_name STRING, job_id STRING, job_state STRING,
        completed_count BIGINT, failed_count BIGINT, last_duration_ms BIGINT, last_ack_at TIMESTAMP""",
    "batch_runs": "batch_id STRING, started_at TIMESTAMP, finished_at TIMESTAMP, status STRING, details STRING",
    "placement_points": "placement BIGINT, points INT",
    "score_settings": "singleton BOOLEAN, kill_points INT",
}

TABLE_SCHEMAS = {
    **INPUT_TABLES,
    "quarantined_events": INPUT_TABLES["raw_events"],
    "ingest_counters": """
        query_id STRING, batch_id BIGINT, namespace STRING, topic STRING, records BIGINT, rejected BIGINT,
        validated BIGINT, duplicates BIGINT, already_stored BIGINT, inserted BIGINT, late BIGINT""",
}
