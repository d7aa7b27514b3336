"""Structured Streaming versions of the incremental farm reports."""
