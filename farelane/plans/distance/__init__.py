"""Ride distance queries."""
