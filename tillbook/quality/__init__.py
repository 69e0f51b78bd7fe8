"""Data quality checks on input data. They count and report violations, but never modify or drop records."""
