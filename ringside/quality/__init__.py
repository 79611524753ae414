"""Data quality tests for models, audits of the facts, and triage of missing or rejected records."""
