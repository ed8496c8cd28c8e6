"""Scans, sources and sinks: Parquet tables, landed CSV files, zip archives and the lake."""
