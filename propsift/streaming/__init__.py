"""Structured Streaming ingest of landed cards or pages into the raw zone."""
