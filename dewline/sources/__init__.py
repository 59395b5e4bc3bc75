"""Data sources and sinks: topics, databases, Parquet tables and shared storage."""
