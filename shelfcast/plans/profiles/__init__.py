"""Approximate data profiling."""
