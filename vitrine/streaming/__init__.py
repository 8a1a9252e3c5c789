"""Incremental jobs over landed files with Structured Streaming."""
