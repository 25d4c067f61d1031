"""Exploratory statistics."""
