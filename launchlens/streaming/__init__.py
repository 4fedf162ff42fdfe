"""Structured Streaming jobs over the launch feed."""
