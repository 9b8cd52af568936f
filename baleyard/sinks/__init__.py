"""Sinks: objects with exact names and Parquet tables with atomic commits."""
