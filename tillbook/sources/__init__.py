"""I/O for CSV, Parquet, merge tables and shared scratch space."""
