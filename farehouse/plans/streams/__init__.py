"""Streaming jobs that replay a dataset's historical data."""
