"""Streaming queries that replay a snapshot in three waves, restarting between waves."""
