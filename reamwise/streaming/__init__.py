"""Structured Streaming jobs over the order and visit feeds."""
