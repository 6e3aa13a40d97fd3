"""Structured Streaming versions of the posting and settlement jobs."""
