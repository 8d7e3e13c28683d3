"""Normalize the flat measurement register into the store's location, child and measurement tables."""
