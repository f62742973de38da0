"""Monitoring tables updated incrementally from streams of readings."""
