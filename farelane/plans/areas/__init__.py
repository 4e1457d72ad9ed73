"""Geospatial demand and traffic queries."""
