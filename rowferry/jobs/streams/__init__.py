"""Streaming ingestion and monitoring jobs."""
