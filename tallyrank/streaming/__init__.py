"""Structured Streaming versions of the running jobs."""
