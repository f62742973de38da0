"""Bronze ingestion and profiling of CSV files in the landing zone."""
