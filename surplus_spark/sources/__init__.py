"""Scans and sinks: Parquet tables, request bodies, CSV exports, split stores."""
