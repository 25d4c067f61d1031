"""Data sources and sinks: folders, Parquet tables, CSV files, HTTP and databases."""
