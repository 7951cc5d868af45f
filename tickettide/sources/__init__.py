"""Readers and writers: Parquet tables, headed CSV, JSON reports and file fingerprints."""
