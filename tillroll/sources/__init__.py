"""Readers and writers for CSV extracts, Parquet datasets, catalog tables, external databases and scratch storage."""
