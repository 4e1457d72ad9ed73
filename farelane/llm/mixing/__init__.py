"""Mixing the sources of a corpus to target weights."""
