"""Structured Streaming jobs over arriving bibliography chunks."""
