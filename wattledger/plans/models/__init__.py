"""Models trained on hourly plant output."""
