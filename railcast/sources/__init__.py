"""Data sources: landing zone JSON files, their Parquet archive, stored tables and SQL databases."""
