"""Readers and writers: Parquet tables, CSV exports and logger CSV uploads."""
