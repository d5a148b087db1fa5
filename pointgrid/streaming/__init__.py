"""Structured Streaming versions of the point jobs."""
