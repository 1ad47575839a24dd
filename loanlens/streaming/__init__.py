"""Structured Streaming jobs over the live snapshot feed."""
