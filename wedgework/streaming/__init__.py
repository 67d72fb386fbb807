"""Resumable Structured Streaming jobs that persist their results to a store."""
