"""Snapshot file ingestion: verify, extract, validate and load."""
