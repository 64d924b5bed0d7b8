"""The star schema: three dimension tables, two fact tables and two feature tables."""
