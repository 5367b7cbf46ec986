"""Data sources: broker topics, message files and table extracts."""
