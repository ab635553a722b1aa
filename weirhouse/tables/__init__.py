"""Catalog tables with exactly-once writes, streaming reads and maintenance operations."""
