"""Derive daily exchange rates from fetched quotes.

Quotes are first deduplicated to one row per currency and day, so every window and series in this module
is bounded by the number of days, however often the same quotes were fetched.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fxledger.functions.dates import date_key
from fxledger.functions.literals import literal
from fxledger.operators.calendar import Calendar
from fxledger.operators.spans import explode_span_days

IS_USD = "currency = 'USD'"
IS_CONFLICT = "rate <> max_rate"
QUOTE_KEY = ("currency", "quote_date")


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes with a non-null date and rate."""
    return quotes.filter("quote_date IS NOT NULL AND rate IS NOT NULL")


def aggregate_daily_quotes(quotes: DataFrame) -> DataFrame:
    """Aggregate to one row per currency and day, with the minimum ``rate``, ``max_rate`` and ``row_count``."""
    return (
        filter_valid_quotes(quotes)
        .groupBy(*QUOTE_KEY)
        .agg(
            expr("min(rate) AS rate"),
            expr("max(rate) AS max_rate"),
            expr("count(*) AS row_count"),
        )
    )


def get_consistent_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate to one quote per currency and day, excluding days with conflicting rates."""
    return (
        aggregate_daily_quotes(quotes)
        .filter(f"NOT {IS_CONFLICT}")
        .select(*QUOTE_KEY, "rate")
    )


def find_quote_conflicts(quotes: DataFrame) -> DataFrame:
    """Return each currency and day with conflicting quotes, with the minimum, maximum and latest fetched rate."""
    return (
        filter_valid_quotes(quotes)
        .groupBy(*QUOTE_KEY, "rate")
        .agg(expr("count(*) AS repeats"), expr("max(fetched_at) AS fetched_at"))
        .groupBy(*QUOTE_KEY)
        .agg(
            expr("sum(repeats) AS row_count"),
            expr("count(*) AS rate_count"),
            expr("min(rate) AS min_rate"),
            expr("max(rate) AS max_rate"),
            expr("max(struct(fetched_at, rate)).rate AS latest_rate"),
        )
        .filter("rate_count > 1")
    )


def build_validity_intervals(
    quotes: DataFrame, extend_last_to: Calendar | None = None
) -> DataFrame:
    """Build the ``valid_from`` to ``valid_to`` interval of each quote. Expects one quote per currency and day.

    A quote is valid until the day before the next one. The last interval ends on its quote date, or extends to
    the end of ``extend_last_to`` if given.
    """
    next_quote_date = (
        "lead(quote_date) OVER (PARTITION BY currency ORDER BY quote_date)"
    )
    final_day = (
        f"greatest(quote_date, {literal(extend_last_to.last_day)})"
        if extend_last_to
        else "quote_date"
    )
    return quotes.selectExpr(
        "currency",
        "quote_date AS valid_from",
        f"coalesce(date_sub({next_quote_date}, 1), {final_day}) AS valid_to",
        "rate",
    )


def forward_fill(
    quotes: DataFrame, calendar: Calendar | None = None, extend_last: bool = False
) -> DataFrame:
    """Return a row per currency and ``day`` with the latest quote on or before that day.

    Expects one quote per currency and day. The series runs from the first quote to the last, clipped to the
    calendar if given. With ``extend_last`` it runs to the end of the calendar. This turns an as-of join into
    an equi-join on ``date_id``.
    """
    if extend_last and calendar is None:
        raise ValueError("extending the last quote needs a calendar")
    start_expr, end_expr = "valid_from", "valid_to"
    if calendar:
        start_expr = f"greatest({start_expr}, {literal(calendar.first_day)})"
        end_expr = f"least({end_expr}, {literal(calendar.last_day)})"
    spans = build_validity_intervals(
        quotes, calendar if extend_last else None
    ).selectExpr(
        "currency",
        "rate",
        "valid_from AS quote_date",
        f"{start_expr} AS first_day",
        f"{end_expr} AS last_day",
    )
    return explode_span_days(spans).selectExpr(
        "currency", "day", f"{date_key('day')} AS date_id", "rate", "quote_date"
    )


def build_published_usd_rates(
    quotes: DataFrame, calendar: Calendar | None = None, extend_last: bool = False
) -> DataFrame:
    """Build the daily USD rate series by forward-filling non-conflicting quotes."""
    return forward_fill(
        get_consistent_quotes(quotes.filter(IS_USD)), calendar, extend_last
    )


def fill_missing_rates(
    stored_rates: DataFrame, quotes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the stored rates with missing days backfilled from published rates, up to the last USD quote."""
    backfill_rates = build_published_usd_rates(quotes, calendar).join(
        stored_rates, "date_id", "left_anti"
    )
    return stored_rates.select("date_id", "rate").unionByName(
        backfill_rates.select("date_id", "rate")
    )


def filter_by_periods(
    df: DataFrame, periods: DataFrame, date_col: str = "day"
) -> DataFrame:
    """Return the rows whose ``date_col`` falls within one of the periods.

    The periods must be disjoint, which keeps their days few enough to broadcast.
    """
    return df.join(
        broadcast(explode_span_days(periods).selectExpr(f"day AS {date_col}")),
        date_col,
        "left_semi",
    )


def upsert_rates(
    stored_rates: DataFrame, daily_rates: DataFrame, batch_id: int | None, now: datetime
) -> DataFrame:
    """Upsert daily rates, setting ``batch_id`` and ``created_at`` even when the rate is unchanged.

    The added ``just_written`` column flags upserted rows. A duplicate day in ``daily_rates`` is an error.
    """
    new_rate = "IF(count(*) = 1, max(rate), raise_error('several rates for ' || date_id)) AS new_rate"
    return stored_rates.join(
        daily_rates.groupBy("date_id").agg(expr(new_rate)), "date_id", "full"
    ).selectExpr(
        "date_id",
        f"IF(new_rate IS NULL, batch_id, {literal(batch_id)}) AS batch_id",
        "coalesce(new_rate, rate) AS rate",
        f"IF(new_rate IS NULL, created_at, {literal(now)}) AS created_at",
        "new_rate IS NOT NULL AS just_written",
    )


def classify_rate_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each rate after an upsert with its ``action``: inserted, updated or kept."""
    row_state = "struct(rate, batch_id, created_at)"
    action = f"CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = {row_state} THEN 'kept' ELSE 'updated' END"
    return after.join(
        before.selectExpr("date_id", f"{row_state} AS earlier"), "date_id", "left"
    ).selectExpr("date_id", "rate", "batch_id", f"{action} AS action")


def find_rate_mismatches(
    stored_rates: DataFrame, quotes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the days whose stored USD rate is missing, stale or unsupported by any published quote."""
    status = """
        CASE WHEN stored_rate IS NULL THEN 'missing' WHEN published_rate IS NULL THEN 'unsupported' ELSE 'stale' END
    """
    published_rates = build_published_usd_rates(quotes, calendar).selectExpr(
        "date_id", "rate AS published_rate"
    )
    return (
        stored_rates.filter(calendar.holds_key("date_id"))
        .selectExpr("date_id", "rate AS stored_rate")
        .join(published_rates, "date_id", "full")
        .filter("NOT stored_rate <=> published_rate")
        .selectExpr("date_id", f"{status} AS status", "stored_rate", "published_rate")
    )
