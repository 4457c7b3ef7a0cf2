"""Scans and sinks: Parquet tables, landed feed pages, CSV publishing."""
