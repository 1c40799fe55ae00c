"""Calendar jobs."""

from pyspark.sql import DataFrame, SparkSession

from fxledger.operators.calendar import ENGLISH_LOCALE, RUSSIAN_LOCALE, Calendar
from fxledger.plans.calendar.store import resolve_calendar, store_calendar
from fxledger.sources.tables import read_table
from fxledger.storage.warehouse import Warehouse


def fill_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate the Russian-locale calendar for every year from the first load batch to the last.

    Reports and spreadsheets join it on ``date_id`` for day and month names, week numbers, and month and quarter ends.
    Existing rows are left unchanged, so the job is idempotent. Returns the full table.
    """
    date_bounds = read_table(spark, data_dir, "load_batches").selectExpr(
        "make_date(year(min(created_at)), 1, 1)",
        "make_date(year(max(created_at)), 12, 31)",
    )
    first_day, last_day = date_bounds.first()
    return store_calendar(
        Warehouse(spark, output_dir), first_day, last_day, RUSSIAN_LOCALE
    )


def extend_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Extend the Russian-locale calendar with English-locale rows to cover every ingested income date.

    Returns every stored date with its day and month names; ``added`` flags dates outside the given calendar.
    """
    calendar = calendar or resolve_calendar(spark, output_dir, data_dir)
    warehouse = Warehouse(spark, output_dir)
    store_calendar(warehouse, calendar.first_day, calendar.last_day, RUSSIAN_LOCALE)
    books = read_table(spark, data_dir, "income_book")
    first_day, last_day = books.selectExpr(
        "date(min(income_date))", "date(max(income_date))"
    ).first()
    return store_calendar(warehouse, first_day, last_day, ENGLISH_LOCALE).selectExpr(
        "date_id",
        "full_date",
        "day_name",
        "month_name",
        f"NOT {calendar.holds('full_date')} AS added",
    )
