"""Forecast each ledger's USD income for the next quarter.

The forecast is the ledger's quarterly run rate (``pace``), with outlier days capped, times a multiplier
(``share``). Ledgers are segmented by payment frequency and recency (``silence``), and each segment's
multiplier is fitted to minimize absolute error in a backtest over earlier quarters.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fxledger.functions.dates import key_date
from fxledger.functions.literals import literal
from fxledger.functions.money import cast_to_total, total
from fxledger.operators.calendar import Calendar
from fxledger.operators.history import get_current_versions
from fxledger.storage.scratch import materialize

BACKTEST_QUARTERS = 4
QUARTER_DAYS = 91

# Cap daily income at this multiple of the ledger's geometric mean, to limit the effect of misplaced decimal points.
DAY_CAP = 4

# Number of days a ledger is assumed to have been active before its first receipt.
LEAD_IN_DAYS = 30

# Multipliers are fitted in increments of 1 / SHARE_STEPS, and only for segments with enough examples.
SHARE_STEPS = 20
MIN_EXAMPLES = 20

# Without a fitted multiplier, forecast the full run rate until a ledger is inactive for this many average payment gaps.
DORMANT_GAPS = 5

_SEGMENT_COLUMNS = ["silence", "frequency"]


def forecast_next_quarter(
    history: DataFrame, cutoff: date, calendar: Calendar
) -> DataFrame:
    """Return previous, actual and forecast quarterly income for ledgers paid in the year before the cutoff."""
    examples = materialize(_build_examples(history, cutoff, calendar))
    multiplier = f"coalesce(share, IF(silence < {DORMANT_GAPS}, 1, 0))"
    # Safe to broadcast: there is one multiplier per segment and a fixed number of segments.
    return (
        examples.filter(f"origin = {literal(cutoff)}")
        .join(
            broadcast(
                _fit_segment_multipliers(examples.filter(f"origin < {literal(cutoff)}"))
            ),
            _SEGMENT_COLUMNS,
            "left",
        )
        .selectExpr(
            "ledger_id",
            "previous_usd",
            "actual_usd",
            f"double(pace) * {multiplier} AS forecast_usd",
        )
    )


def _build_examples(history: DataFrame, cutoff: date, calendar: Calendar) -> DataFrame:
    """Build one example per ledger and forecast ``origin``: features known before it and the next quarter's income."""
    origins = ", ".join(
        f"add_months({literal(cutoff)}, {-3 * quarters_back})"
        for quarters_back in range(BACKTEST_QUARTERS + 1)
    )
    geometric_mean = "exp(avg(IF(day < origin, CAST(ln(usd) AS DECIMAL(8,5)), NULL)) OVER (PARTITION BY ledger_id, origin))"
    tenure_days = f"(first_age + {LEAD_IN_DAYS})"
    return (
        get_current_versions(history)
        .filter(f"income_usd > 0 AND {calendar.holds_key('date_id')}")
        .groupBy("ledger_id", "date_id")
        .agg(expr("sum(income_usd) AS usd"))
        .selectExpr("ledger_id", f"{key_date('date_id')} AS day", "usd")
        # Shuffle while there is at most one row per ledger and day, before the explode copies them for each origin.
        .repartition("ledger_id")
        .selectExpr("*", f"explode(array({origins})) AS origin")
        .filter("day < add_months(origin, 3)")
        .selectExpr(
            "*",
            "IF(day < origin, datediff(origin, day), NULL) AS age",
            f"least(usd, {cast_to_total(f'{DAY_CAP} * {geometric_mean}')}) AS capped",
        )
        .groupBy("ledger_id", "origin")
        .agg(
            expr("count(age) AS paid_days"),
            expr("max(age) AS first_age"),
            expr("min(age) AS last_age"),
            expr("sum(IF(age > 0, capped, NULL)) AS earned"),
            expr(
                f"{total('IF(age > 0 AND day >= add_months(origin, -3), usd, NULL)')} AS previous_usd"
            ),
            expr(f"{total('IF(age IS NULL, usd, NULL)')} AS actual_usd"),
        )
        .filter("last_age <= datediff(origin, add_months(origin, -12))")
        .selectExpr(
            "ledger_id",
            "origin",
            "previous_usd",
            "actual_usd",
            f"{cast_to_total(f'double(earned) * {QUARTER_DAYS} / {tenure_days}')} AS pace",
            f"least(last_age * paid_days DIV ({tenure_days} - last_age), {DORMANT_GAPS + 1}) AS silence",
            f"least(greatest(floor(log2(paid_days * {QUARTER_DAYS} / {tenure_days})), 0), 2) AS frequency",
        )
    )


def _fit_segment_multipliers(examples: DataFrame) -> DataFrame:
    """Fit each segment's median of actual income / run rate, weighted by run rate to minimize absolute error."""
    partition_clause = f"PARTITION BY {', '.join(_SEGMENT_COLUMNS)}"
    ratio_bucket = (
        f"round(least(double(actual_usd) / double(pace), 2) * {SHARE_STEPS}) AS step"
    )
    return (
        examples.filter("pace > 0")
        .groupBy(*_SEGMENT_COLUMNS, expr(ratio_bucket))
        .agg(expr("sum(pace) AS weight"), expr("count(*) AS examples"))
        .selectExpr(
            "*",
            f"sum(weight) OVER ({partition_clause} ORDER BY step) * 2 >= sum(weight) OVER ({partition_clause}) AS past_half",
            f"sum(examples) OVER ({partition_clause}) >= {MIN_EXAMPLES} AS is_known",
        )
        .filter("past_half AND is_known")
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(expr(f"min(step) / {SHARE_STEPS} AS share"))
    )
