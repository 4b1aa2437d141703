"""Structured Streaming jobs that incrementally update tables as files, revisions and readings arrive."""
