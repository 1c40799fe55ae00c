"""Storage layer: warehouse tables, scratch tables and the audit log."""
