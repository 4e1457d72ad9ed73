"""Models trained on fleet data."""
