"""Jobs that process landed CSV files through the bronze, silver and gold layers."""
