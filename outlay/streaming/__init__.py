"""Structured Streaming jobs that update a lake's tables with exactly-once semantics across restarts."""
