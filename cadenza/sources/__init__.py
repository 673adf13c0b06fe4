"""Scans and sinks: fixed-schema table reads, CSV text and Parquet outputs."""
