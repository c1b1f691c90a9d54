"""Readers and writers: Parquet tables, raw rating files, the raw catalogue, CSV reports."""
