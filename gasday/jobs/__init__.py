"""Idempotent batch jobs that update a warehouse. Each is safe to rerun after an interruption."""
