"""Ruble valuation of lots: income at the official rate, and the FX gain on dollars sold later.

The rates table has one row per day regardless of the number of lots, so it is broadcast and lots are
priced without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fxledger.functions.dates import quarter_columns
from fxledger.functions.money import MONEY_TYPE, cast_to_total, multiply_money
from fxledger.operators.calendar import Calendar
from fxledger.operators.history import get_current_versions
from fxledger.operators.rates import build_published_usd_rates

QUARTER_KEY = ("calendar_year", "calendar_quarter")
LEDGER_QUARTER_KEY = ("ledger_id", *QUARTER_KEY)

# SQL expressions over a lot and the two rate columns added by lookup_rates. The bank's own rate is not used,
# and FX losses are never offset against income.
INCOME = multiply_money("income_usd", "income_rate")
FX_GAIN_OR_LOSS = f"({multiply_money('exchange_value', 'sale_rate')} - {multiply_money('exchange_value', 'income_rate')})"
FX_GAIN = f"greatest({FX_GAIN_OR_LOSS}, 0)"
LOT_VALUE = f"(coalesce({INCOME}, 0) + {FX_GAIN})"
PRICE_COLUMNS = (
    f"CAST({INCOME} AS {MONEY_TYPE}) AS income_value",
    f"CAST({FX_GAIN} AS {MONEY_TYPE}) AS gain_value",
)


def with_rate(
    rows: DataFrame, rates: DataFrame, date_id: str = "date_id", name: str = "rate"
) -> DataFrame:
    """Left-join the daily rate on the ``date_id`` column and add it as ``name``; null if the day has no rate."""
    return (
        rows.alias("own")
        .join(
            broadcast(rates).alias("daily"),
            expr(f"daily.date_id = own.{date_id}"),
            "left",
        )
        .selectExpr("own.*", f"daily.rate AS {name}")
    )


def lookup_rates(lots: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``income_rate`` for ``date_id`` and ``sale_rate`` for ``exchange_date_id``; missing rates are null."""
    return with_rate(
        with_rate(lots, rates, "date_id", "income_rate"),
        rates,
        "exchange_date_id",
        "sale_rate",
    )


def join_calendar_quarters(
    rows: DataFrame, calendar: Calendar, date_id: str = "date_id"
) -> DataFrame:
    """Filter rows to the calendar's date range and add ``calendar_year`` and ``calendar_quarter``."""
    return rows.filter(calendar.holds_key(date_id)).selectExpr(
        *[name for name in rows.columns if name not in QUARTER_KEY],
        *quarter_columns(date_id),
    )


def get_reportable_lots(
    lots: DataFrame, rates: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the lots within the calendar that have an income rate, with their rate and quarter columns."""
    return lookup_rates(join_calendar_quarters(lots, calendar), rates).filter(
        "income_rate IS NOT NULL"
    )


def build_fact_income(history: DataFrame, rates: DataFrame) -> DataFrame:
    """Build ruble fact rows for the current versions that have an income rate, in a single scan of the history.

    Each version produces a row of ``kind`` income, plus a row of kind fx_gain if its sale realized a gain.
    Both are booked on the income date.
    """
    return (
        lookup_rates(get_current_versions(history), rates)
        .filter("income_rate IS NOT NULL")
        .selectExpr(
            "version_id",
            "ledger_id",
            "date_id",
            "batch_id",
            f"stack(2, 'income', {INCOME}, 'fx_gain', {cast_to_total(FX_GAIN_OR_LOSS)}) AS (kind, income_value)",
        )
        .filter("kind = 'income' OR income_value > 0")
    )


def quarter_totals(facts: DataFrame, calendar: Calendar) -> DataFrame:
    """Sum ruble income per ledger and calendar quarter. The total is null if all its values are null."""
    return (
        join_calendar_quarters(facts, calendar)
        .groupBy(*LEDGER_QUARTER_KEY)
        .agg(expr(f"{cast_to_total('sum(income_value)')} AS income_value"))
    )


def summarize_quarters(facts: DataFrame, calendar: Calendar) -> DataFrame:
    """Count ledgers and facts and sum ruble income per quarter. The income is null if all its values are null."""
    count_exprs = "count(DISTINCT ledger_id) AS ledger_count", "count(*) AS fact_count"
    income_expr = f"{cast_to_total('sum(income_value)')} AS income_value"
    return (
        join_calendar_quarters(facts, calendar)
        .groupBy(*QUARTER_KEY)
        .agg(*map(expr, [*count_exprs, income_expr]))
    )


def price_from_quotes(
    history: DataFrame, quotes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Price the current versions at the latest USD quote on or before each day, with no staleness limit."""
    daily_rates = build_published_usd_rates(quotes, calendar, extend_last=True)
    lots = get_current_versions(history).filter(calendar.holds_key("date_id"))
    return (
        lookup_rates(lots, daily_rates)
        .join(broadcast(daily_rates.select("date_id", "quote_date")), "date_id", "left")
        .selectExpr(
            "version_id",
            "ledger_id",
            "date_id",
            "quote_date",
            "income_rate AS rate",
            *PRICE_COLUMNS,
        )
    )


def find_pricing_errors(history: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the current versions whose income or gain cannot be computed, with the first matching ``reason``."""
    reason_expr = """
        CASE WHEN income_rate IS NULL THEN 'no_income_rate'
             WHEN income_usd IS NULL THEN 'no_amount'
             WHEN exchange_value IS NOT NULL AND exchange_date_id IS NULL THEN 'no_sale_date'
             WHEN exchange_value IS NOT NULL AND sale_rate IS NULL THEN 'no_sale_rate'
             WHEN exchange_value IS NULL AND exchange_date_id IS NOT NULL THEN 'no_sale_value' END
    """
    return (
        lookup_rates(get_current_versions(history), rates)
        .selectExpr("*", f"{reason_expr} AS reason")
        .filter("reason IS NOT NULL")
        .select(
            "version_id",
            "ledger_id",
            "date_id",
            "exchange_date_id",
            "income_usd",
            "exchange_value",
            "reason",
        )
    )
