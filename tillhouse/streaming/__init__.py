"""Structured Streaming jobs that keep warehouse tables up to date between daily runs.

Each job takes streams of raw rows from any source and returns the started query. By default it processes
all available data and stops. On restart, it resumes from its checkpoint in the warehouse.
"""
