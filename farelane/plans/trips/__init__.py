"""Trip reconstruction from segments, and route analysis."""
