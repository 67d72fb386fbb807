"""Readers and writers for Parquet tables, edge files, line streams and committed job state."""
