"""Individual load steps and data repairs."""
