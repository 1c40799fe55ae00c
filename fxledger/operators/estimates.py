"""Approximate aggregates and sampling over receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.money import MONEY_TYPE, cast_to_total
from fxledger.operators.calendar import Calendar
from fxledger.operators.history import get_current_versions
from fxledger.operators.ordering import with_window_columns
from fxledger.operators.valuation import QUARTER_KEY, join_calendar_quarters

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of 0.8 percent.
SKETCH_BITS = 14

# At or above this magnitude, distinct amounts can round to the same double.
_PRECISION_LOSS_THRESHOLD = 10**11


def estimate_amount_quantiles(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the count and approximate quantiles of current amounts per quarter.

    Each quantile is an amount that occurs in the data.
    """
    lots = join_calendar_quarters(
        get_current_versions(history).filter("income_usd IS NOT NULL"), calendar
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    approx_quantiles = lots.groupBy(*QUARTER_KEY).agg(
        F.expr("count(*) AS lot_count"),
        F.expr(
            f"percentile_approx(double(income_usd), array({probabilities}), {QUANTILE_ACCURACY}) AS estimates"
        ),
    )
    # The sketch stores doubles, so recover the exact value of very large amounts from the table. Parquet
    # statistics let this second scan skip every row group without such amounts.
    large_amounts = (
        lots.filter(
            f"income_usd >= {_PRECISION_LOSS_THRESHOLD} OR income_usd <= -{_PRECISION_LOSS_THRESHOLD}"
        )
        .groupBy(*QUARTER_KEY, F.expr("double(income_usd) AS estimate"))
        .agg(F.expr("min(income_usd) AS exact"))
    )
    return (
        approx_quantiles.selectExpr(
            *QUARTER_KEY, "lot_count", "posexplode(estimates) AS (index, estimate)"
        )
        .join(large_amounts, [*QUARTER_KEY, "estimate"], "left")
        .selectExpr(
            "*", f"coalesce(exact, try_cast(estimate AS {MONEY_TYPE})) AS amount"
        )
        .groupBy(*QUARTER_KEY, "lot_count")
        .agg(
            *[
                F.expr(f"min(amount) FILTER (WHERE index = {index}) AS {name}")
                for index, name in enumerate(QUANTILES)
            ]
        )
    )


def estimate_distinct_receipts(books: DataFrame, calendar: Calendar) -> DataFrame:
    """Return row counts and approximate distinct ledger and receipt counts per month, per year and overall.

    A single scan builds monthly HyperLogLog sketches, which are merged for the yearly and overall estimates.
    """
    sketch_inputs = {
        "ledger": "ledger_id",
        "receipt": "xxhash64(ledger_id, date(income_date), income_usd)",
    }
    return (
        books.filter(calendar.holds("income_date"))
        .groupBy(F.expr("trunc(date(income_date), 'month') AS month"))
        .agg(
            F.expr("count(*) AS row_count"),
            *[
                F.expr(f"hll_sketch_agg({expr}, {SKETCH_BITS}) AS {name}")
                for name, expr in sketch_inputs.items()
            ],
        )
        .selectExpr(
            "*",
            "explode(array(date_format(month, 'yyyy-MM'), string(year(month)), 'all')) AS period",
        )
        .groupBy("period")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            *[
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}_estimate")
                for name in sketch_inputs
            ],
        )
    )


def monetary_unit_sample(
    history: DataFrame, calendar: Calendar, interval_usd: int = 100_000
) -> DataFrame:
    """Sample the current lots at which the year's running USD total crosses a multiple of ``interval_usd``.

    ``hits`` is the number of multiples that each lot crosses.
    """
    lots = join_calendar_quarters(
        get_current_versions(history).filter("income_usd > 0"), calendar
    )
    running_totals = with_window_columns(
        lots,
        ["calendar_year"],
        ["ledger_id", "date_id", "version_id"],
        running={"running_usd": "income_usd"},
    )
    return running_totals.selectExpr(
        "version_id",
        "calendar_year",
        "ledger_id",
        "income_usd",
        f"{cast_to_total('running_usd')} AS running_usd",
        f"running_usd DIV {interval_usd} - (running_usd - income_usd) DIV {interval_usd} AS hits",
    ).filter("hits > 0")
