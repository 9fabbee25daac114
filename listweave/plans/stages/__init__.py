"""Intermediate matching results, for debugging and for downstream tools."""
