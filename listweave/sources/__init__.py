"""Readers and writers for Parquet tables, JSON Lines deliveries and TSV match files."""
