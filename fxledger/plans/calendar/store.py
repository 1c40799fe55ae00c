"""Storage for the warehouse calendar, which defines the date range that loads retain and reports cover."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fxledger.operators.calendar import (
    BOOKKEEPING_YEARS,
    RUSSIAN_LOCALE,
    Calendar,
    build_dim_date,
)
from fxledger.storage.warehouse import Snapshot, Transaction, Warehouse

CALENDAR_TABLE = "dim_date"

# Marker that stores the first and last dates for which books have been merged into the history.
CALENDAR_MARKER = "history_calendar"


def get_stored_calendar(*snapshots: Snapshot) -> Calendar:
    """Return the calendar of the first snapshot that has one, falling back to ``BOOKKEEPING_YEARS``.

    The range runs from the earliest to the latest date in either the calendar table or the calendar marker.
    """
    for snapshot in snapshots:
        boundary_dates = [
            date.fromisoformat(day) for day in snapshot.marks.get(CALENDAR_MARKER, [])
        ]
        if not snapshot.is_empty(CALENDAR_TABLE):
            boundary_dates += (
                snapshot.read(CALENDAR_TABLE)
                .selectExpr("min(full_date)", "max(full_date)")
                .first()
            )
        if boundary_dates:
            return Calendar(min(boundary_dates), max(boundary_dates))
    return BOOKKEEPING_YEARS


def resolve_calendar(spark: SparkSession, *warehouse_dirs: str | None) -> Calendar:
    """Resolve the calendar from a job's output and input directories using :func:`get_stored_calendar`."""
    return get_stored_calendar(
        *[Warehouse(spark, path).snapshot() for path in warehouse_dirs if path]
    )


def record_calendar(transaction: Transaction, calendar: Calendar) -> None:
    """Record the calendar used by a merge. The range may only grow, as a narrower one would close the excluded lots."""
    bounds = [str(calendar.first_day), str(calendar.last_day)]
    first_day, last_day = transaction.marks.get(CALENDAR_MARKER, bounds)
    if bounds[0] > first_day or bounds[1] < last_day:
        raise ValueError(
            f"the history is kept for {first_day}/{last_day}; give a calendar that covers these days"
        )
    transaction.marks[CALENDAR_MARKER] = bounds


def store_calendar(
    warehouse: Warehouse,
    first_day: date | None,
    last_day: date | None,
    locale: str = RUSSIAN_LOCALE,
    table: str | None = None,
) -> DataFrame:
    """Append missing dates to the calendar table, or overwrite ``table`` with this range, and return the table.

    The range is empty if either bound is missing or the start is after the end.
    """
    calendar = (
        Calendar(first_day, last_day)
        if first_day and last_day
        else Calendar(date.max, date.min)
    )
    dim_date = build_dim_date(warehouse.spark, calendar, locale)
    with warehouse.transaction() as transaction:
        if table:
            transaction.replace(table, dim_date)
        else:
            transaction.append_missing(CALENDAR_TABLE, dim_date, ["date_id"])
    return transaction.read(table or CALENDAR_TABLE)
