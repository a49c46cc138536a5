"""Cleaning and joining the raw extracts."""
