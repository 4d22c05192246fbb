"""Incrementally update stored tables from streams.

Input can arrive arbitrarily late or be redelivered, so no watermark could safely evict state.
State is therefore persisted in tables rather than on executors. Every sink is idempotent: a
micro-batch takes effect exactly once, even if it is replayed or retried after an interruption.
"""
