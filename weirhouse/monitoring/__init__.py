"""Ingestion monitoring reports for offsets, loads, payloads and traffic."""
