"""Approximate aggregates, sampling, duplicate detection and ML models."""
