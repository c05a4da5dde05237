"""Structured Streaming jobs over the landed tweet feed."""
