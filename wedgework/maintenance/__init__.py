"""Persisted tables maintained through idempotent incremental loads."""
