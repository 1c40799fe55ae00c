"""Shared operator utilities: array operations, bounded Arrow batches, sampling, and joins that shuffle less text."""
