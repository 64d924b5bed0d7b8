"""Data Vault layer: an audit copy of the feeds that preserves source IDs without merging or remapping them."""
