"""Feed health and data quality monitoring."""
