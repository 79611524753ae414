"""Data sources and sinks: input directories, warehouse tables, streaming sources and scratch space."""
