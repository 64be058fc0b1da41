"""Data sources and sinks: declared schemas, input directories and stored tables."""
