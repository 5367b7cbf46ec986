"""Ingestion from producer events to table rows: publish, decode, cast, load and replay."""
