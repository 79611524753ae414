"""Warehouse models derived from stored facts: typed facts, matches, players, sessions and server windows."""
