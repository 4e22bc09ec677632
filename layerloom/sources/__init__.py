"""Readers and writers for Parquet tables, text formats, saved models and versioned directories."""
