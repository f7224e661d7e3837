"""Incrementally updated tables and the Structured Streaming utilities that feed them."""
