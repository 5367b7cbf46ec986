"""Parquet sinks with exactly-once writes across job restarts."""
