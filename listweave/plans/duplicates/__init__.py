"""Duplicates among the matches and within each list."""
