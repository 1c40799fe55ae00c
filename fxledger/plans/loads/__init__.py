"""Warehouse loads: extract, transform and fact rebuild stages, run individually or as one batch."""
