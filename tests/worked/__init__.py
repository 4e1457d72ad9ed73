"""Query tests on small synthetic datasets with hand-calculated expected results."""
