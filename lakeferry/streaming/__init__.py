"""Structured Streaming jobs over a log that keeps arriving as files."""
