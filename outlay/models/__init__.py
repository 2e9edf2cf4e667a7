"""Models trained on cleaned expense data."""
