"""Readers and writers for Parquet tables, raw files, delimited exports and scratch storage."""
