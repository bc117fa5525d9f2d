"""Structured Streaming ingestion of arriving feed files."""
