"""Analyses of yearly country data, deduplicated to one row per country and year."""
