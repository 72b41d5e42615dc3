"""Incremental jobs over arriving post deliveries (Structured Streaming)."""
