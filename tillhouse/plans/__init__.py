"""Batch jobs that ingest feeds and keep the warehouse up to date."""
