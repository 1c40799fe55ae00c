"""Data quality checks that catch errors in landed books before they reach a report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.money import cast_to_total, multiply_money, total
from fxledger.operators.books import BOOK_KEY, get_book_order, keep_latest_batch
from fxledger.operators.calendar import Calendar
from fxledger.operators.combine import estimate_salt_counts, lookup, with_runtime_stats
from fxledger.operators.crowding import share_out
from fxledger.operators.ordering import exact_quantiles
from fxledger.operators.valuation import with_rate
from fxledger.storage.files import is_broadcastable


def diff_consecutive_books(books: DataFrame) -> DataFrame:
    """Return the net change in the count of each distinct row between a book and the ledger's previous book."""
    content_exprs = {
        "income_day": "date(income_date)",
        "income_usd": "income_usd",
        "exchange_day": "date(exchange_date)",
        "exchange_value": "exchange_value",
        "exchange_rate": "exchange_rate",
    }
    # Each row contributes +1 to its own book and -1 to the next, so unchanged rows cancel out.
    deltas_expr = """
        stack(2, batch_id, previous_batch_id, 1,
                 next_batch_id, batch_id, -1) AS (batch_id, previous_batch_id, row_change)
    """
    content_columns = [f"{expr} AS {name}" for name, expr in content_exprs.items()]
    key = [*BOOK_KEY, "previous_batch_id", *content_exprs]
    changes = (
        lookup(books, with_runtime_stats(get_book_order(books)), BOOK_KEY)
        .selectExpr("ledger_id", deltas_expr, *content_columns)
        .filter("batch_id IS NOT NULL AND previous_batch_id IS NOT NULL")
    )
    if is_broadcastable(books):
        return _net_changes(changes, key)

    # Nearly all rows are distinct, so map-side aggregation would hold a task's entire input in memory.
    delta_count = 2 * books.count()
    if salt_count_expr := estimate_salt_counts(
        books.selectExpr("ledger_id", *content_columns), ["ledger_id", *content_exprs]
    ):
        salted = changes.selectExpr(
            "*", f"pmod(spark_partition_id(), {salt_count_expr}) AS _salt"
        )
        salted_key = [*key, "_salt"]
        changes = _net_changes(share_out(salted, salted_key, delta_count), salted_key)
    return _net_changes(share_out(changes, key, delta_count), key)


def _net_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        changes.groupBy(*key)
        .agg(F.expr("sum(row_change) AS row_change"))
        .filter("row_change <> 0")
    )


def count_rows_by_pricing_status(
    books: DataFrame, rates: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count the rows of each ledger's latest book by pricing status: priced, or the reason they cannot be."""
    status_expr = """
        CASE WHEN income_date IS NULL THEN 'no_date'
             WHEN date_id IS NULL THEN 'outside_calendar'
             WHEN rate IS NULL THEN 'no_rate'
             WHEN income_usd IS NULL THEN 'no_amount'
             ELSE 'priced' END
    """
    status_totals = (
        books.selectExpr("*", f"{calendar.key('income_date')} AS date_id")
        .transform(with_rate, rates)
        .groupBy(*BOOK_KEY, F.expr(f"{status_expr} AS fate"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"{total('income_usd')} AS income_usd"),
            F.expr(
                cast_to_total(f"sum({multiply_money('income_usd', 'rate')})")
                + " AS income_value"
            ),
        )
    )
    return keep_latest_batch(status_totals).drop("batch_id")


def find_duplicate_receipts(book_rows: DataFrame) -> DataFrame:
    """Find receipts with the same day and amount, and the extra income they add. Expects one book per ledger."""
    return (
        book_rows.filter("income_date IS NOT NULL AND income_usd IS NOT NULL")
        .groupBy("ledger_id", F.expr("date(income_date) AS income_day"), "income_usd")
        .agg(F.expr("count(*) AS row_count"), F.expr("min(row_id) AS first_row_id"))
        .filter("row_count > 1")
        .selectExpr(
            "*", f"{cast_to_total('income_usd * (row_count - 1)')} AS extra_usd"
        )
    )


def find_outlier_receipts(
    book_rows: DataFrame, factor: int = 10, min_receipts: int = 10
) -> DataFrame:
    """Find positive amounts over ``factor`` times above or below the exact median. Expects one book per ledger."""
    receipts = book_rows.filter("income_usd > 0").select(
        "row_id", "ledger_id", "income_usd"
    )
    medians = exact_quantiles(receipts, ["ledger_id"], "income_usd", {"median_usd": 50})
    direction_expr = f"""
        CASE WHEN income_usd > median_usd * {factor} THEN 'high' WHEN income_usd * {factor} < median_usd THEN 'low' END
    """
    return (
        lookup(
            receipts,
            with_runtime_stats(medians.filter(f"value_count >= {min_receipts}")),
            ["ledger_id"],
        )
        .selectExpr(
            "row_id",
            "ledger_id",
            "income_usd",
            "median_usd",
            f"{direction_expr} AS direction",
        )
        .filter("direction IS NOT NULL")
    )
