"""Data sources and sinks: Parquet, CSV and binary files, database tables and message topics."""
