"""Streaming writes to stored tables, with exactly-once semantics across restarts."""
