"""Streaming tables, updated incrementally with exactly-once semantics as transaction files arrive."""
