"""Structured Streaming jobs over landed files and file-arrival messages."""
