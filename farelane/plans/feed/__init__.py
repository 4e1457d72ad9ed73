"""Segment metrics and data quality queries for the live feed."""
