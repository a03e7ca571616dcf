"""Structured Streaming versions of the admission and reservation jobs."""
