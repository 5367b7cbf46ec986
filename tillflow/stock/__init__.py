"""Reports on warehouse balances, supplies and losses."""
