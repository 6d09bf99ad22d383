"""Structured Streaming versions of the ratings and wiki jobs, for incremental input."""
