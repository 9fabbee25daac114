"""Incremental updates to lists and matches as changes are published."""
