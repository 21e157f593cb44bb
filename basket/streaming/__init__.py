"""Structured Streaming load of the purchase feed."""
