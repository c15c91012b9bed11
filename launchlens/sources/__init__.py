"""Readers and writers: explicit schemas, JSON Lines dumps, CSV and Parquet tables."""
