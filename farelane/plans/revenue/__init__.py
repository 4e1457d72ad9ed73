"""Airport revenue queries: reports, time series and sensitivity analyses."""
