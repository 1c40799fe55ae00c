"""Predict each ledger's bank exchange rate as a learned multiple of the official rate."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from fxledger.functions.dates import date_key
from fxledger.functions.literals import literal
from fxledger.operators.calendar import Calendar
from fxledger.operators.combine import lookup, with_runtime_stats
from fxledger.operators.history import get_exchanged_lots
from fxledger.operators.valuation import with_rate

BASIS_POINTS = 10_000

# Manually entered rates outside this range, in basis points of the official rate, are treated as data entry errors.
PLAUSIBLE_BPS_RANGE = (5_000, 15_000)


def predict_bank_rates(
    history: DataFrame, rates: DataFrame, cutoff: date, calendar: Calendar
) -> DataFrame:
    """Return ``predicted_rate`` for sales on or after the cutoff, and for earlier sales with no entered rate.

    A ledger's multiplier is the median over its pre-cutoff sales, falling back to the median across ledgers.
    Rounding to whole basis points in a fixed range bounds the median's memory use, regardless of row count.
    """
    official_rates = rates.filter(calendar.holds_key("date_id"))
    sales = with_rate(
        get_exchanged_lots(history), official_rates, "exchange_date_id", "official_rate"
    ).filter("official_rate > 0")
    is_training = (
        f"(exchange_date_id < {date_key(literal(cutoff))} AND exchange_rate > 0)"
    )
    min_bps, max_bps = PLAUSIBLE_BPS_RANGE
    ledger_medians = with_runtime_stats(
        sales.filter(is_training)
        .selectExpr(
            "ledger_id",
            f"rint(double(exchange_rate) / double(official_rate) * {BASIS_POINTS}) AS points",
        )
        .filter(f"points >= {min_bps} AND points <= {max_bps}")
        .groupBy("ledger_id")
        .agg(expr("median(points) AS points"))
    )
    multiplier_bps = coalesce(
        "points",
        ledger_medians.selectExpr("median(points)").scalar(),
        lit(BASIS_POINTS),
    )
    return lookup(
        sales.filter(f"{is_training} IS NOT TRUE"),
        ledger_medians,
        ["ledger_id"],
        "left",
    ).select(
        "version_id",
        "ledger_id",
        "official_rate",
        "exchange_rate",
        (expr(f"double(official_rate) / {BASIS_POINTS}") * multiplier_bps).alias(
            "predicted_rate"
        ),
    )
