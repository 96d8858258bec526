"""Structured Streaming jobs over arriving pages, records and snapshot files."""
