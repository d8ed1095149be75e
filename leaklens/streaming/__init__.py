"""Structured Streaming versions of the daily marts."""
