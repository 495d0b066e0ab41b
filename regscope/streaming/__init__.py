"""Structured Streaming jobs that keep the incremental tables current."""
