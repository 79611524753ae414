"""Ringside: Spark pipelines for match and server telemetry from a battle royale game."""

__version__ = "0.1.0"
