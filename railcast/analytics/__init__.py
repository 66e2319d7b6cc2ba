"""Analytics on the stored tables: feed health, data quality, punctuality, crowding and network structure."""
