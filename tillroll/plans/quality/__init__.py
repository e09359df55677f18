"""Data quality checks and profiling for the exports and the warehouse."""
