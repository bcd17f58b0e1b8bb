"""Structured Streaming jobs with exactly-once results across restarts."""
