"""End-to-end loads, from fetching the feed to delivering the star schema."""
