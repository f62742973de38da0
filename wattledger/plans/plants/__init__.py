"""The plant tables: cleaned readings, hubs, link, satellite and period averages."""
