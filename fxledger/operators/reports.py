"""Income reports built from the lot history and the stored rates.

Each report first aggregates lots per ledger and day, quarter or year. Window functions and joins run only
on those aggregates, whose row count per ledger is bounded by the calendar.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.functions.dates import key_date
from fxledger.functions.literals import literal
from fxledger.functions.money import cast_to_total, multiply_money, total
from fxledger.operators.calendar import Calendar
from fxledger.operators.history import get_current_versions, get_exchanged_lots
from fxledger.operators.valuation import (
    FX_GAIN_OR_LOSS,
    FX_GAIN,
    LEDGER_QUARTER_KEY,
    LOT_VALUE,
    QUARTER_KEY,
    join_calendar_quarters,
    lookup_rates,
    get_reportable_lots,
    with_rate,
)

# Number of hash buckets per quarter used in the first stage of ranking ledgers.
RANKING_BUCKETS = 1024


def aggregate_ledger_quarters(
    history: DataFrame, rates: DataFrame, calendar: Calendar
) -> DataFrame:
    """Sum current lots per ledger and quarter into ``income_value`` and its FX gain portion, ``gain_value``."""
    return (
        get_reportable_lots(get_current_versions(history), rates, calendar)
        .groupBy(*LEDGER_QUARTER_KEY)
        .agg(
            expr(f"{total(LOT_VALUE)} AS income_value"),
            expr(f"{total(FX_GAIN)} AS gain_value"),
        )
    )


def annual_statements(
    history: DataFrame, rates: DataFrame, ledgers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return quarterly and year-to-date income per ledger and year."""
    quarter_totals = [
        f"{total(f'IF(calendar_quarter = {quarter}, lot_value, NULL)')} AS q{quarter}"
        for quarter in range(1, 5)
    ]
    return (
        get_reportable_lots(get_current_versions(history), rates, calendar)
        .selectExpr(
            *LEDGER_QUARTER_KEY, f"{LOT_VALUE} AS lot_value", f"{FX_GAIN} AS gain"
        )
        .groupBy("ledger_id", "calendar_year")
        .agg(*map(expr, quarter_totals), expr(f"{total('gain')} AS gain_value"))
        .join(ledgers.select("ledger_id", "title"), "ledger_id", "left")
        .selectExpr(
            "ledger_id",
            "calendar_year",
            "title",
            "q1",
            "q2",
            "q3",
            "q4",
            f"{cast_to_total('q1 + q2')} AS half_year",
            f"{cast_to_total('q1 + q2 + q3')} AS nine_months",
            f"{cast_to_total('q1 + q2 + q3 + q4')} AS full_year",
            "gain_value",
        )
    )


def build_calendar_rollup(
    history: DataFrame, rates: DataFrame, calendar: Calendar
) -> DataFrame:
    """Roll up lot count, distinct ledger count and income by day, month, quarter, year and all time.

    A ledger is counted only on its first active day in each period. This makes the distinct counts
    additive like the other measures, so every level can be derived from the daily totals.
    """
    period_formats = {"month": "yyyy-MM", "quarter": "yyyy-'Q'Q", "year": "yyyy"}
    first_day_conditions = {
        "yyyy-MM-dd": "true",
        **{
            pattern: f"(day_before >= trunc(day, '{unit}')) IS NOT TRUE"
            for unit, pattern in period_formats.items()
        },
        "'all'": "day_before IS NULL",
    }
    stack_args = ", ".join(
        f"date_format(day, {literal(pattern)}), ledgers{level}"
        for level, pattern in enumerate(first_day_conditions)
    )
    return (
        get_reportable_lots(get_current_versions(history), rates, calendar)
        .groupBy("ledger_id", expr(f"{key_date('date_id')} AS day"))
        .agg(expr("count(*) AS lots"), expr(f"{total(LOT_VALUE)} AS value"))
        .selectExpr(
            "*", "lag(day) OVER (PARTITION BY ledger_id ORDER BY day) AS day_before"
        )
        .groupBy("day")
        .agg(
            expr("sum(lots) AS lots"),
            expr("sum(value) AS value"),
            *[
                expr(f"count_if({condition}) AS ledgers{level}")
                for level, condition in enumerate(first_day_conditions.values())
            ],
        )
        .selectExpr(
            f"stack({len(first_day_conditions)}, {stack_args}) AS (period, ledgers)",
            "lots",
            "value",
        )
        .groupBy("period")
        .agg(
            expr("sum(lots) AS lot_count"),
            expr("sum(ledgers) AS ledger_count"),
            expr(f"{total('value')} AS income_value"),
        )
    )


def rank_top_ledgers(quarter_values: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each quarter's top ledgers by income, with their share of the quarter's total.

    Ranking runs in two stages. Each hash bucket emits only its own top N and its subtotal, so no single
    task has to process all of a quarter's ledgers.
    """
    quarter_partition = f"PARTITION BY {', '.join(QUARTER_KEY)}"
    bucket_partition = f"{quarter_partition}, bucket"
    rank_order = "ORDER BY income_value DESC, ledger_id"
    return (
        quarter_values.selectExpr(
            "*", f"pmod(hash(ledger_id), {RANKING_BUCKETS}) AS bucket"
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({bucket_partition} {rank_order}) AS bucket_place",
            f"sum(income_value) OVER ({bucket_partition}) AS bucket_value",
        )
        .filter(f"bucket_place <= {top_n}")
        .selectExpr(
            "*",
            f"row_number() OVER ({quarter_partition} {rank_order}) AS place",
            f"sum(IF(bucket_place = 1, bucket_value, NULL)) OVER ({quarter_partition}) AS quarter_value",
        )
        .filter(f"place <= {top_n}")
        .selectExpr(
            *QUARTER_KEY,
            "place",
            "ledger_id",
            "income_value",
            "try_divide(double(income_value), double(quarter_value)) AS share",
        )
    )


def compute_fx_gains_and_losses(
    history: DataFrame, rates: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return realized FX gains, losses and their net per ledger and quarter of sale."""
    sales = join_calendar_quarters(
        get_exchanged_lots(history).filter(calendar.holds_key("date_id")),
        calendar,
        "exchange_date_id",
    )
    return (
        lookup_rates(sales, rates)
        .filter("income_rate IS NOT NULL AND sale_rate IS NOT NULL")
        .selectExpr(
            *LEDGER_QUARTER_KEY, "exchange_value", f"{FX_GAIN_OR_LOSS} AS result"
        )
        .groupBy(*LEDGER_QUARTER_KEY)
        .agg(
            expr("count(*) AS sale_count"),
            expr(f"{total('exchange_value')} AS sold_usd"),
            expr(f"{total('greatest(result, 0)')} AS gain_value"),
            expr(f"{total('least(result, 0)')} AS loss_value"),
            expr(f"{total('result')} AS net_value"),
        )
    )


def compute_bank_spreads(
    history: DataFrame, rates: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compare the value of USD sold at the bank rate and at the official rate, per ledger and year of sale."""
    sales = get_exchanged_lots(history).filter(
        "exchange_value > 0 AND exchange_rate > 0"
    )
    return (
        join_calendar_quarters(sales, calendar, "exchange_date_id")
        .transform(with_rate, rates, "exchange_date_id", "sale_rate")
        .filter("sale_rate IS NOT NULL")
        .groupBy("ledger_id", "calendar_year")
        .agg(
            expr("count(*) AS sale_count"),
            expr(f"{total('exchange_value')} AS sold_usd"),
            expr(
                f"{total(multiply_money('exchange_value', 'exchange_rate'))} AS bank_value"
            ),
            expr(
                f"{total(multiply_money('exchange_value', 'sale_rate'))} AS official_value"
            ),
        )
        .selectExpr(
            "*",
            f"{cast_to_total('official_value - bank_value')} AS spread_value",
            "double(bank_value) / double(sold_usd) AS average_bank_rate",
        )
    )


def compute_usd_balances(history: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each ledger's closing USD balance and its official value for every day with a receipt or sale."""
    unpivot_movements = """
        stack(2, date_id, income_usd, NULL,
                 exchange_date_id, NULL, exchange_value) AS (date_id, received, sold)
    """
    running_balance = "sum(received_usd - sold_usd) OVER (PARTITION BY ledger_id ORDER BY date_id ROWS UNBOUNDED PRECEDING)"
    return (
        get_current_versions(history)
        .selectExpr("ledger_id", unpivot_movements)
        .filter("date_id IS NOT NULL AND coalesce(received, sold) IS NOT NULL")
        .groupBy("ledger_id", "date_id")
        .agg(
            expr(f"{total('received')} AS received_usd"),
            expr(f"{total('sold')} AS sold_usd"),
        )
        .selectExpr("*", f"{cast_to_total(running_balance)} AS balance_usd")
        .transform(with_rate, rates)
        .selectExpr(
            "ledger_id",
            "date_id",
            "received_usd",
            "sold_usd",
            "balance_usd",
            f"{multiply_money('balance_usd', 'rate')} AS balance_value",
        )
    )
