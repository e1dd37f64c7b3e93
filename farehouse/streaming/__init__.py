"""Streaming ingestion and aggregation of incoming trip files."""
