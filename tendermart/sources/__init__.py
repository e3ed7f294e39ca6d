"""Data sources and sinks: landed feeds, settings, the warehouse and scratch storage."""
