"""Governed metrics: each is defined once and can be sliced by any attribute of the star schema."""
