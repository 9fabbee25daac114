"""Data profiling and data quality checks on the lists before matching."""
