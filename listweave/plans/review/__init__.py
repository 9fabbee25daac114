"""Analyst review queues and evaluation of matches against review verdicts."""
