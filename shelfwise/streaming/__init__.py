"""Structured Streaming jobs over the rating-change feed and incoming files."""
