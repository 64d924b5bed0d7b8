"""Table storage and readers for feeds, CSV landing folders and graph files."""
