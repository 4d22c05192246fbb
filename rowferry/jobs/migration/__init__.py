"""Incremental loads, replays and migrations."""
