"""Ingestion, validation and export of income books."""
