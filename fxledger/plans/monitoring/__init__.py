"""Monitoring of past loads based on the audit log."""
