"""The reports: pure functions from input DataFrames to a lazy result."""
