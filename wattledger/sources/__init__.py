"""Data sources and storage: raw tables, landing folders and stored tables."""
