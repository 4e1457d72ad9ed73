"""Ingestion of raw files and the feed into clean, typed tables."""
