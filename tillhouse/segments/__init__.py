"""Customer and product segmentation based on ordered business rules."""
