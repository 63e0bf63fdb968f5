"""Structured Streaming jobs.

A backfill may deliver data that is a year old, so these jobs set no watermark and never drop late
rows. Their state is persisted on disk, either in RocksDB or in the tables that they write. Results
are independent of arrival order, batch boundaries and restarts.
"""
