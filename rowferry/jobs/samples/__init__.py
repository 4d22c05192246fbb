"""Synthetic user generation and post-load sanity checks."""
