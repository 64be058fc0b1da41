"""Ingest landed list pages and service responses into the raw quote and market-cap tables."""
