"""Storage layer: job outputs, versioned tables and shared scratch space."""
