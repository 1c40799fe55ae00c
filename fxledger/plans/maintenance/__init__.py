"""Maintenance of ledgers and the rows that reference them."""
