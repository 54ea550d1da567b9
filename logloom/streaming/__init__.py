"""Structured Streaming versions of the log and text jobs."""
