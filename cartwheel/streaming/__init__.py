"""Structured Streaming jobs over a feed of landed order files."""
