"""Readers and writers for CSV files, published tables and intermediate results."""
