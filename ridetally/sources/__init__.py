"""Readers for input tables and CSV files, and Parquet writers for results."""
