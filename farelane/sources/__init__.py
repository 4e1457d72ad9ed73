"""Data sources: the fleet's Parquet tables, its text formats, and utilities to replay both."""
