"""Job orchestration: the model dependency graph, concurrent writes and SQL equivalents of queries."""
