"""Metadata-driven streaming ingestion on PySpark: topics to bronze tables to silver tables."""

__version__ = "0.1.0"
