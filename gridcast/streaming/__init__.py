"""Streaming versions of the landing jobs (Structured Streaming)."""
