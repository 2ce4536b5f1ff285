"""Structured Streaming jobs that update output tables exactly once across restarts."""
