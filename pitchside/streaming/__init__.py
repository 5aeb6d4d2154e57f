"""Structured Streaming loads and running counts."""
