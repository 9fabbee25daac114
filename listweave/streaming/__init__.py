"""Streaming jobs that process incoming files, changes and requests and write results to tables."""
