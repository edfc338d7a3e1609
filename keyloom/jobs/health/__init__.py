"""Health checks for input topics: skew, out-of-order records, lateness and load."""
