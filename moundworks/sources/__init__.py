"""Data sources and sinks: raw files, CSV exports, Parquet directories and catalog tables."""
