"""Data quality checks, freshness, reconciliation, and audits that explain check failures."""
