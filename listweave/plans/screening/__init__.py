"""Screening of external names against the lists."""
