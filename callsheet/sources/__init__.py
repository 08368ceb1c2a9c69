"""Readers and writers for input tables, CSV files, Parquet tables and text files."""
