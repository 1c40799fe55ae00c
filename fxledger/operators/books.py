"""Transformations for landed income books and their lots.

A book is a full snapshot of a trader's receipts: the rows of one ``ledger_id`` and ``batch_id``, ordered by
``row_id``. Ledger sizes can be heavily skewed, so nothing here shuffles an entire book to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.functions.dates import date_key, format_dotted_date
from fxledger.functions.keys import format_guid, key_digest
from fxledger.functions.money import decimal_to_string
from fxledger.operators.calendar import Calendar
from fxledger.operators.combine import lookup
from fxledger.operators.ordering import with_window_columns
from fxledger.schemas import BOOK_COLUMNS, DATE_COLUMNS, LOT_VALUE_COLUMNS
from fxledger.storage.files import is_broadcastable
from fxledger.storage.scratch import materialize, materialize_with_counts

BOOK_KEY = ("ledger_id", "batch_id")
CENTS_SCALE = 2


def keep_latest_batch(book_aggregates: DataFrame) -> DataFrame:
    """Filter to each ledger's latest batch. Expects an aggregate with a bounded number of rows per book."""
    return (
        book_aggregates.selectExpr(
            "*", "max(batch_id) OVER (PARTITION BY ledger_id) AS _latest"
        )
        .filter("batch_id = _latest")
        .drop("_latest")
    )


def get_latest_books(books: DataFrame, reread: bool = False) -> DataFrame:
    """Return the rows of each ledger's latest batch.

    Set ``reread`` if the result will be read more than once; it is then materialized if it requires a shuffle.
    """
    latest_batches = books.groupBy("ledger_id").agg(
        expr("max(batch_id) AS batch_id"), expr("min(batch_id) AS first_book")
    )
    if reread or not is_broadcastable(latest_batches):
        latest_batches, counts = materialize_with_counts(
            latest_batches, resent="first_book < batch_id"
        )
        if not counts["resent"]:
            # Every ledger has a single book, so the join would only drop rows with null keys.
            return books.filter("ledger_id IS NOT NULL AND batch_id IS NOT NULL")
    latest_batches = latest_batches.select(*BOOK_KEY)
    latest_rows = lookup(books, latest_batches, BOOK_KEY, "left_semi").selectExpr(
        *books.columns
    )
    return (
        materialize(latest_rows)
        if reread and not is_broadcastable(latest_batches)
        else latest_rows
    )


def get_book_order(df: DataFrame) -> DataFrame:
    """Return each book's 1-based ``book_no``, ``previous_batch_id`` and ``next_batch_id`` within its ledger."""
    window = "OVER (PARTITION BY ledger_id ORDER BY batch_id)"
    return (
        df.select(*BOOK_KEY)
        .distinct()
        .selectExpr(
            "*",
            f"row_number() {window} AS book_no",
            f"lag(batch_id) {window} AS previous_batch_id",
            f"lead(batch_id) {window} AS next_batch_id",
        )
    )


def classify_incoming_books(books: DataFrame, merged: DataFrame) -> DataFrame:
    """Classify incoming books against those already merged. ``merged_in`` is the requested or assigned merge stamp.

    ``standing`` is new, current (the last book merged), replaced (merged, then superseded) or late (arrived after
    a later book was merged). ``merged_in`` is increased where needed to keep it non-decreasing within a ledger.
    """
    last_merged = merged.groupBy("ledger_id").agg(
        expr("max(batch_id) AS last_book"), expr("max(merged_in) AS last_stamp")
    )
    merged_keys = merged.selectExpr(*BOOK_KEY, "true AS seen").distinct()
    status_expr = """
        CASE WHEN last_book IS NULL OR batch_id > last_book THEN 'new' WHEN batch_id = last_book THEN 'current'
             WHEN seen THEN 'replaced' ELSE 'late' END
    """
    new_book_rank = (
        "count_if(standing = 'new') OVER (PARTITION BY ledger_id ORDER BY batch_id)"
    )
    return (
        books.join(merged_keys, list(BOOK_KEY), "left")
        .join(last_merged, "ledger_id", "left")
        .selectExpr("*", f"{status_expr} AS standing")
        .selectExpr(
            *BOOK_KEY,
            f"greatest(merged_in, last_stamp + {new_book_rank}) AS merged_in",
            "standing",
        )
    )


def is_outside_calendar(calendar: Calendar) -> str:
    """Return a SQL predicate for book rows that are not lots because their date is null or outside the calendar."""
    return f"{calendar.holds('income_date')} IS NOT TRUE"


def resolve_date_keys(books: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter to receipts within the calendar and convert dates to keys. Out-of-range exchange dates become null."""
    return books.filter(calendar.holds("income_date")).selectExpr(
        "row_id",
        *BOOK_KEY,
        f"{date_key('income_date')} AS date_id",
        "income_usd",
        f"{calendar.key('exchange_date')} AS exchange_date_id",
        "exchange_value",
        "exchange_rate",
    )


def number_lots(receipts: DataFrame) -> DataFrame:
    """Add ``lot_order``, the 1-based row number of each receipt within its book and day, ordered by ``row_id``."""
    numbered = with_window_columns(
        receipts, [*BOOK_KEY, "date_id"], ["row_id"], position="lot_order"
    )
    return numbered.selectExpr(*receipts.columns, "int(lot_order) AS lot_order")


def stage_lots(books: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the numbered lots of all books."""
    lots = number_lots(resolve_date_keys(books, calendar))
    return lots.selectExpr(
        "row_id", *BOOK_KEY, "date_id", "lot_order", *LOT_VALUE_COLUMNS
    )


def comparison_exprs(scale: int = CENTS_SCALE) -> list[str]:
    """Return SQL expressions for the lot values used in change detection, with money rounded to ``scale`` places."""
    return [
        name if name == "exchange_date_id" else f"round({name}, {scale})"
        for name in LOT_VALUE_COLUMNS
    ]


def with_hash_keys(lots: DataFrame, scale: int = CENTS_SCALE) -> DataFrame:
    """Add ``natural_key``, a hash of the lot's date and order, and ``version_key``, which also covers its values."""
    key_columns = ["date_id", "lot_order"]
    hash_inputs = {
        "natural_key": key_columns,
        "version_key": [*key_columns, *comparison_exprs(scale)],
    }
    digests = lots.selectExpr(
        "*", *[f"{key_digest(*parts)} AS {name}" for name, parts in hash_inputs.items()]
    )
    return digests.selectExpr(
        *lots.columns, *[f"{format_guid(name)} AS {name}" for name in hash_inputs]
    )


def income_date_bounds(
    books: DataFrame,
    calendar: Calendar,
    cover_exchange_dates: bool = False,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of each book's lots, or nulls if it has none.

    With ``cover_exchange_dates``, the bounds also include the days the lots were sold. ``also`` lists additional
    aggregate expressions to compute per book.
    """
    start_expr = end_expr = "date(income_date)"
    if cover_exchange_dates:
        exchange_day = (
            f"IF({calendar.holds('exchange_date')}, date(exchange_date), NULL)"
        )
        start_expr = f"least({start_expr}, {exchange_day})"
        end_expr = f"greatest({end_expr}, {exchange_day})"
    lot_filter = f"FILTER (WHERE {calendar.holds('income_date')})"
    aggregates = [
        f"min({start_expr}) {lot_filter} AS first_day",
        f"max({end_expr}) {lot_filter} AS last_day",
        *also,
    ]
    return books.groupBy(*BOOK_KEY).agg(*map(expr, aggregates))


def format_book_lines(books: DataFrame) -> DataFrame:
    """Format each ledger's latest book as numbered lines of five semicolon-separated fields, with nulls left empty."""
    fields = [
        format_dotted_date(name) if name in DATE_COLUMNS else decimal_to_string(name)
        for name in BOOK_COLUMNS
    ]
    concat_args = ", ".join(f"coalesce({field}, '')" for field in fields)
    numbered = with_window_columns(
        get_latest_books(books, reread=True),
        ["ledger_id"],
        ["row_id"],
        position="line_no",
    )
    return numbered.selectExpr(
        "ledger_id", "line_no", f"concat_ws(';', {concat_args}) AS line"
    )
