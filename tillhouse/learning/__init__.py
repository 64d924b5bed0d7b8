"""Machine learning counterparts of the fixed rules. Every model is deterministic across runs."""
