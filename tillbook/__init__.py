"""Retail sales pipeline on Apache Spark, from raw point-of-sale extracts to a warehouse, reports and BI exports."""

__version__ = "0.1.0"
