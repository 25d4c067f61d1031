"""Data quality checks for the stored tables."""
