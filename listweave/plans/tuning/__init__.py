"""Sensitivity analysis for match rules and their parameters."""
