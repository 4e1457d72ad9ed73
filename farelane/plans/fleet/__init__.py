"""Fleet utilization and supply and demand queries."""
