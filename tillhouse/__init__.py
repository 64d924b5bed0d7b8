"""Spark pipelines that turn raw retail feeds into validated tables, governed metrics and a knowledge graph."""

__version__ = "0.1.0"
