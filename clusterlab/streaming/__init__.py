"""Structured Streaming jobs over the popularity feed."""
