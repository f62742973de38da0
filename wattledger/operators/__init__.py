"""Generic DataFrame operators with no plant- or country-specific logic."""
