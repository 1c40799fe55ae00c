"""Find days in the books that have no stored rate, and the periods to fetch to backfill them.

Gaps are computed once over the calendar and then joined to each book's date bounds; books are never exploded
into days. DataFrames derived from the calendar have at most one row per day, which bounds the size of their
windows and broadcasts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fxledger.functions.dates import date_key
from fxledger.operators.books import BOOK_KEY, income_date_bounds, keep_latest_batch
from fxledger.operators.calendar import Calendar
from fxledger.operators.spans import (
    DAY_COUNT,
    clip_to_islands,
    find_date_islands,
    merge_spans,
    explode_span_days,
    merge_month_spans,
)

# Periods are stored as half-open intervals: start date inclusive, end date exclusive.
PERIOD_KEYS = (
    f"{date_key('first_day')} AS start_date_id",
    f"{date_key('date_add(last_day, 1)')} AS end_date_id",
)


def find_missing_rate_days(days: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the rows whose ``day`` has no stored rate."""
    return days.join(
        rates.selectExpr("date_id AS rated_id"),
        expr(f"rated_id = {date_key('day')}"),
        "left_anti",
    )


def find_ledger_rate_gaps(
    books: DataFrame,
    rates: DataFrame,
    calendar: Calendar,
    cover_exchange_dates: bool = False,
) -> DataFrame:
    """Return contiguous ranges of days with no rate within the date bounds of each ledger's latest book."""
    bounds = keep_latest_batch(
        income_date_bounds(books, calendar, cover_exchange_dates)
    )
    islands = find_date_islands(
        find_missing_rate_days(calendar.days(books.sparkSession), rates)
    )
    gaps = clip_to_islands(bounds, islands)
    return gaps.selectExpr(
        "ledger_id", "first_day", "last_day", f"{DAY_COUNT} AS day_count"
    )


def find_ledger_gap_periods(
    books: DataFrame,
    rates: DataFrame,
    calendar: Calendar,
    cover_exchange_dates: bool = False,
) -> DataFrame:
    """Return contiguous ranges of whole months that cover each ledger's rate gaps."""
    month_spans = merge_month_spans(
        find_ledger_rate_gaps(books, rates, calendar, cover_exchange_dates),
        ["ledger_id"],
        ["day_count"],
    )
    return month_spans.selectExpr(
        "ledger_id", *PERIOD_KEYS, "int(day_count) AS missing_days"
    )


def find_combined_gap_periods(
    books: DataFrame,
    rates: DataFrame,
    calendar: Calendar,
    cover_exchange_dates: bool = False,
) -> DataFrame:
    """Return contiguous ranges of whole months that cover the rate gaps of all ledgers' latest books."""
    bounds = keep_latest_batch(
        income_date_bounds(books, calendar, cover_exchange_dates)
    )
    required_days = explode_span_days(
        merge_spans(bounds.filter("first_day IS NOT NULL"))
    )
    return merge_month_spans(
        find_missing_rate_days(required_days, rates).selectExpr(
            "day AS first_day", "day AS last_day"
        )
    )


def compute_book_coverage(
    books: DataFrame, rates: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return each book's date bounds and the number of days and lots within them that have no stored rate."""
    daily_coverage = broadcast(
        calendar.days(books.sparkSession)
        .join(rates, "date_id", "left")
        .selectExpr(
            "day",
            "rate IS NULL AS unrated",
            "count_if(rate IS NULL) OVER (ORDER BY day) AS unrated_so_far",
        )
    )
    start_counts = daily_coverage.selectExpr(
        "day AS first_day", "unrated_so_far - int(unrated) AS unrated_before"
    )
    end_counts = daily_coverage.selectExpr("day AS last_day", "unrated_so_far")
    books_with_coverage = books.selectExpr("*", "date(income_date) AS day").join(
        daily_coverage, "day", "left"
    )
    return (
        income_date_bounds(
            books_with_coverage, calendar, also=["count_if(unrated) AS unrated_lots"]
        )
        .join(start_counts, "first_day", "left")
        .join(end_counts, "last_day", "left")
        .selectExpr(
            *BOOK_KEY,
            f"{date_key('first_day')} AS first_date_id",
            f"{date_key('last_day')} AS last_date_id",
            f"coalesce(bigint({DAY_COUNT}), 0) AS day_count",
            "coalesce(unrated_so_far - unrated_before, 0) AS missing_days",
            "unrated_lots",
        )
    )
