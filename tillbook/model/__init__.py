"""The star schema: pricing, deduplicated and enriched sales, and dimension tables."""
