"""Structured Streaming versions of the count reports and the state table."""
