"""Ingest landed responses into the warehouse and validate the incoming data."""
