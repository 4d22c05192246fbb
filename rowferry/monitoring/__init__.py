"""Monitoring reports built from transfer logs.

`runs` has one row per run_id. `log` has one entry per batch read or write attempt, and may
contain duplicate entries with the same log_id.
"""
