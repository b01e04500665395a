"""Structured Streaming jobs over landed panel files."""
