"""Classify toy figures into categories from their photos."""
