"""Data sources and sinks: Parquet and CSV tables, databases, and synthetic user data."""
