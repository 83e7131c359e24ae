"""Structured Streaming jobs that update tables as form submissions and statistics arrive."""
