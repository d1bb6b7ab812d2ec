"""Restartable Structured Streaming queries for ingestion and data quality checks."""
