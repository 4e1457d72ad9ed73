"""Models trained on the archive and applied to unseen data."""
