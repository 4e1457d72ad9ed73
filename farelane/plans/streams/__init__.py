"""Queries that run the streaming jobs over a replay of the archive."""
