"""Data sources and sinks: CSV exports, Parquet tables and SQL databases."""
