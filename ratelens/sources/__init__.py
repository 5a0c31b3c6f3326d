"""Readers and writers: Parquet tables, CSV review exports and rate-table text."""
