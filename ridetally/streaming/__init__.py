"""Structured Streaming jobs that incrementally update tables, metrics and alerts."""
