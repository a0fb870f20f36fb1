"""Structured Streaming jobs over the scraped case stream."""
