"""Convert raw string feeds into typed, deduplicated tables with data quality flags."""
