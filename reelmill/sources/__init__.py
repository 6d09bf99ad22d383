"""Readers for the raw JSON and CSV files, and for directories of Parquet tables."""
