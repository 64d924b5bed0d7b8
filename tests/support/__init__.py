"""Shared test utilities: feed builders, reference implementations and row comparison helpers."""
