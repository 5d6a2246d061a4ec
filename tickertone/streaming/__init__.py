"""Structured Streaming jobs that incrementally update tables as bars, files, posts and comments arrive."""
