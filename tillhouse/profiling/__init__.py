"""Data profiling for raw tables. Each function takes a mapping of named tables and profiles them in one job."""
