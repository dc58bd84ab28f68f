"""Ingestion jobs that load files and API responses into raw tables."""
