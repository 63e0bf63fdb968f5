"""Readers and writers for Parquet tables, the remote feed service and external databases."""
