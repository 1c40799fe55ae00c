"""Derive date ranges, feed calls and income totals from requests for official rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fxledger.functions.dates import format_dotted_date
from fxledger.functions.literals import literal
from fxledger.functions.money import cast_to_total
from fxledger.operators.calendar import Calendar
from fxledger.operators.history import get_current_versions
from fxledger.operators.spans import DAY_COUNT, merge_spans, split_spans

# Maximum number of days requested in a single feed call.
WINDOW_DAYS = 55

IS_INVERTED_RANGE = "first_day > last_day"
INVERTED_RANGE_REASON = "start_after_end"


def normalize_request_ranges(requests: DataFrame) -> DataFrame:
    """Derive each request's ``first_day`` and ``last_day``. The resulting range may be inverted.

    A request missing either bound defaults to the year to date. Every range is capped at the request date.
    """
    is_open_ended = "from_at IS NULL OR to_at IS NULL"
    return requests.selectExpr(
        "request_id",
        "currency",
        f"IF({is_open_ended}, trunc(date(requested_at), 'year'), date(from_at)) AS first_day",
        f"IF({is_open_ended}, date(requested_at), least(date(to_at), date(requested_at))) AS last_day",
    )


def split_request_windows(
    ranges: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Split each range into ``from_date`` to ``to_date`` windows, one per feed call. Inverted ranges yield none."""
    return split_spans(ranges, window_days, "window_no").withColumnsRenamed(
        {"first_day": "from_date", "last_day": "to_date"}
    )


def rate_request_url(base_url: str, code: str = "currency") -> str:
    """Return a SQL expression for a window's feed URL; ``code`` is an expression for the feed's currency code."""
    return (
        f"concat({literal(base_url)}, '?date_req1=', {format_dotted_date('from_date')}, "
        f"'&date_req2=', {format_dotted_date('to_date')}, '&VAL_NM_RQ=', {code})"
    )


def coalesce_ranges(ranges: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Merge overlapping or adjacent ranges per currency, and count the feed calls each merged range needs."""
    valid_ranges = ranges.filter(f"NOT {IS_INVERTED_RANGE}").selectExpr(
        "*", "1L AS request_count"
    )
    return merge_spans(valid_ranges, ["currency"], ["request_count"]).selectExpr(
        "currency",
        "first_day AS from_date",
        "last_day AS to_date",
        "request_count",
        f"int(({DAY_COUNT} + {window_days - 1}) DIV {window_days}) AS window_count",
    )


def sum_income_in_ranges(
    requests: DataFrame, history: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count current lots and sum USD income in each request's raw range, both excluding and including its end date.

    Each result is the difference of two running totals over the calendar, which avoids a range join between
    requests and lots. The totals have one row per day, which bounds the size of their window and broadcasts.
    """
    lots = get_current_versions(history)
    daily_totals = lots.groupBy("date_id").agg(
        expr("count(*) AS lots"), expr("sum(income_usd) AS usd")
    )

    def running_totals_expr(frame_end: str) -> str:
        window = f"OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        return f"struct(coalesce(sum(lots) {window}, 0) AS lots, {cast_to_total(f'coalesce(sum(usd) {window}, 0)')} AS usd)"

    running_totals = broadcast(
        calendar.days(requests.sparkSession)
        .join(daily_totals, "date_id", "left")
        .selectExpr(
            "day",
            f"{running_totals_expr('1 PRECEDING')} AS before",
            f"{running_totals_expr('CURRENT ROW')} AS through",
        )
    )
    clipped_ranges = requests.selectExpr(
        "request_id",
        f"greatest(date(from_at), {literal(calendar.first_day)}) AS first_day",
        f"IF(date(from_at) <= date(to_at), least(date(to_at), {literal(calendar.last_day)}), NULL) AS last_day",
        f"date(to_at) > {literal(calendar.last_day)} AS ends_later",
    )
    return (
        clipped_ranges.join(
            running_totals.selectExpr("day AS first_day", "before AS start"),
            "first_day",
            "left",
        )
        .join(running_totals.withColumnRenamed("day", "last_day"), "last_day", "left")
        .selectExpr("*", "IF(ends_later, through, before) AS until")
        .selectExpr(
            "request_id",
            "coalesce(until.lots - start.lots, 0) AS lot_count",
            f"{cast_to_total('coalesce(until.usd - start.usd, 0)')} AS income_usd",
            "coalesce(through.lots - start.lots, 0) AS lot_count_inclusive",
            f"{cast_to_total('coalesce(through.usd - start.usd, 0)')} AS income_usd_inclusive",
        )
    )
