"""Track restatements of quarterly totals caused by changes to the history or the rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fxledger.functions.literals import literal
from fxledger.functions.money import cast_to_total, total
from fxledger.operators.calendar import Calendar
from fxledger.operators.history import get_current_versions
from fxledger.operators.rates import build_published_usd_rates
from fxledger.operators.valuation import (
    LEDGER_QUARTER_KEY,
    LOT_VALUE,
    QUARTER_KEY,
    join_calendar_quarters,
    lookup_rates,
    get_reportable_lots,
)


def compute_quarter_deltas(
    history: DataFrame, rates: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return each batch's net change in income per ledger and quarter, and the running total after it."""
    window = f"OVER (PARTITION BY {', '.join(LEDGER_QUARTER_KEY)} ORDER BY batch_id ROWS UNBOUNDED PRECEDING)"
    return (
        get_reportable_lots(history, rates, calendar)
        .selectExpr("*", f"{LOT_VALUE} AS lot_value")
        .selectExpr(
            *LEDGER_QUARTER_KEY,
            "stack(2, batch_id, lot_value, end_batch_id, -lot_value) AS (batch_id, change)",
        )
        .filter("batch_id IS NOT NULL")
        .groupBy(*LEDGER_QUARTER_KEY, "batch_id")
        .agg(expr(f"{total('change')} AS value_change"))
        .selectExpr(
            "*", f"{cast_to_total(f'sum(value_change) {window}')} AS income_value"
        )
    )


def find_reporting_batches(batches: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the lowest batch ID created after the end of each calendar quarter, as ``report_batch_id``."""

    def quarter_index(date_expr: str) -> str:
        return f"(year({date_expr}) * 4 + quarter({date_expr}) - 1)"

    first_quarter = quarter_index(literal(calendar.first_day))
    last_quarter = quarter_index(literal(calendar.last_day))
    return (
        batches.selectExpr(
            "batch_id",
            f"least({quarter_index('created_at')} - 1, {last_quarter}) AS last_ended",
        )
        .filter(f"last_ended >= {first_quarter}")
        .selectExpr(
            "batch_id", f"explode(sequence({first_quarter}, last_ended)) AS ended"
        )
        .groupBy(
            expr("int(ended DIV 4) AS calendar_year"),
            expr("ended % 4 + 1 AS calendar_quarter"),
        )
        .agg(expr("min(batch_id) AS report_batch_id"))
    )


def find_restated_totals(
    history: DataFrame, rates: DataFrame, batches: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the ledger quarters whose current total differs from the total first reported."""
    active_when_reported = "batch_id <= report_batch_id AND (end_batch_id IS NULL OR end_batch_id > report_batch_id)"
    # Safe to broadcast: there is at most one reporting batch per calendar quarter.
    return (
        get_reportable_lots(history, rates, calendar)
        .join(broadcast(find_reporting_batches(batches, calendar)), list(QUARTER_KEY))
        .selectExpr("*", f"{LOT_VALUE} AS lot_value")
        .groupBy(*LEDGER_QUARTER_KEY, "report_batch_id")
        .agg(
            expr(
                f"{total(f'IF({active_when_reported}, lot_value, NULL)')} AS reported_value"
            ),
            expr(
                f"{total('IF(end_batch_id IS NULL, lot_value, NULL)')} AS current_value"
            ),
        )
        .filter("reported_value <> current_value")
    )


def compute_correction_impact(
    history: DataFrame, rates: DataFrame, quotes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the ledger quarters whose total would change if published quotes overrode the stored rates."""
    lot_value_expr = f"IF(income_rate IS NULL, NULL, {LOT_VALUE})"
    lots_at_stored_rates = lookup_rates(
        join_calendar_quarters(get_current_versions(history), calendar), rates
    ).selectExpr(
        "* EXCEPT (income_rate, sale_rate)",
        f"{lot_value_expr} AS stored_lot_value",
        "income_rate AS stored_income_rate",
        "sale_rate AS stored_sale_rate",
    )
    # Sale dates may fall outside the calendar, so the rate series covers every day from the first quote to the last.
    return (
        lookup_rates(lots_at_stored_rates, build_published_usd_rates(quotes))
        .withColumns(
            {
                name: expr(f"coalesce({name}, stored_{name})")
                for name in ("income_rate", "sale_rate")
            }
        )
        .groupBy(*LEDGER_QUARTER_KEY)
        .agg(
            expr(f"{total('stored_lot_value')} AS stored_value"),
            expr(f"{total(lot_value_expr)} AS corrected_value"),
        )
        .filter("stored_value <> corrected_value")
    )
