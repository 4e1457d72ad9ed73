"""Idempotent batch jobs that write their results to the given paths."""
