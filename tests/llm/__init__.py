"""Tests for the corpus operators. All texts, addresses, keys and numbers in them are synthetic."""
