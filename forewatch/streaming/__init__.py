"""Structured Streaming jobs over the live reading, score and ticket feeds."""
