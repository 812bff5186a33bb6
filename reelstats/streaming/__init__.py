"""Structured Streaming jobs that keep rating aggregates and clean tables current."""
