"""Read-only data quality checks for the feed, the warehouse tables and the load log."""
