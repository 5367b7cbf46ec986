"""Streaming ingestion, a live dashboard and reports for POS sales and warehouse movements."""
