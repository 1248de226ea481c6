"""Streaming ingest of uploaded sheet lines."""
