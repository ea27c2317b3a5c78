"""Structured Streaming versions of the footfall jobs."""
