"""Render Python values as Spark SQL literals."""

from datetime import date, datetime


def literal(value: str | int | date | datetime | None) -> str:
    """Render a value as a SQL literal that is independent of the session time zone."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, int):
        return f"{value:d}L"
    # Spark applies ${name} variable substitution even inside string literals.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"
