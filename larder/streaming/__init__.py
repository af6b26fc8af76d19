"""Structured Streaming jobs over the landing log of order payloads."""
