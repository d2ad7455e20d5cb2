"""Structured Streaming jobs that incrementally update stored tables from request and change events."""
