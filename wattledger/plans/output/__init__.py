"""Analyses of hourly plant output, deduplicated by plant-hour."""
