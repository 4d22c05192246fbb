"""Sync jobs configured by the JSON job files in this package."""
