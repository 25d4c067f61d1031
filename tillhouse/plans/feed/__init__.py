"""Reading, cleaning and validating the feed."""
