"""Audit reports on feed data quality and on row loss and fan-out in the tables."""
