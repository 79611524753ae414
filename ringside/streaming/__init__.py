"""Structured Streaming jobs that ingest the event topics and incrementally update marts as facts arrive."""
