"""Ruble-denominated reports, from quarterly totals to the annual tax return."""
