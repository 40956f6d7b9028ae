"""Readers and writers: Parquet tables, headerless point CSV and raw point lines."""
