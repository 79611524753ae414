"""Warehouse batch jobs: setup, builds, reconciliation, archiving, replays, exports and maintenance."""
