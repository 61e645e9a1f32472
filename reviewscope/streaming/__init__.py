"""Structured Streaming jobs over a landed review feed."""
