"""Validation of the three feeds and their mapping to a common incident schema."""
