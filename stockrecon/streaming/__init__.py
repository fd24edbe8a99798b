"""Structured Streaming jobs over the inventory movement stream."""
