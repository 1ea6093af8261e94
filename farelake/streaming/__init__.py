"""Streaming jobs that update tables as files land, with exactly-once semantics across restarts."""
