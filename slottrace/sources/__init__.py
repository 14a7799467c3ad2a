"""Readers and writers for Parquet tables, the CSV master table, run folders and logs."""
