"""Business reports and published datasets."""
