"""Streaming ingestion of income books and workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from fxledger.functions.dates import quarter_columns
from fxledger.functions.money import MONEY_TYPE, total
from fxledger.operators.books import BOOK_KEY, keep_latest_batch, resolve_date_keys
from fxledger.operators.calendar import Calendar
from fxledger.operators.changes import replay_books
from fxledger.operators.valuation import (
    FX_GAIN,
    INCOME,
    LEDGER_QUARTER_KEY,
    LOT_VALUE,
    lookup_rates,
    with_rate,
)
from fxledger.plans.calendar.store import get_stored_calendar
from fxledger.plans.history.store import merge_books
from fxledger.plans.intake.landing import land_workbooks
from fxledger.sources.tables import ensure_parallelism
from fxledger.sources.workbooks import DEFAULT_SHEET
from fxledger.storage.audit import utc_now
from fxledger.storage.files import small_splits
from fxledger.storage.scratch import materialize, scratch_scope
from fxledger.storage.warehouse import Destination, Transaction, Warehouse
from fxledger.streaming.runner import (
    read_file_path_stream,
    read_inbox_stream,
    read_complete_deliveries,
    start_stream,
)

PRICED_RECEIPTS_TABLE = "priced_receipts"
HELD_RECEIPTS_TABLE = "held_receipts"
BOOK_TOTALS_TABLE = "book_totals"

PRICED_COLUMNS = (
    "row_id",
    "ledger_id",
    "batch_id",
    "date_id",
    "income_value",
    "gain_value",
)

# Sale details stored on a priced receipt whose sale date has no rate yet, so the gain can be backfilled later.
_UNRATED_SALE_EXPR = """
    IF(sale_rate IS NULL AND exchange_date_id IS NOT NULL AND exchange_value IS NOT NULL,
       struct(exchange_date_id, exchange_value, income_rate), NULL) AS open_sale
"""


def start_books_stream(
    warehouse: Warehouse,
    inbox: str,
    interval: str | None = None,
    calendar: Calendar | None = None,
) -> StreamingQuery:
    """Merge incoming books into the history table. Each book must arrive complete in a single delivery.

    A book already merged by this stream or a batch load is a no-op. A book superseded by a newer one for the same
    ledger is quarantined. A backlog is processed in bounded batches of complete deliveries.
    """

    def merge_batch(transaction: Transaction, files_df: DataFrame) -> None:
        books_df = materialize(
            read_complete_deliveries(files_df, "income_book").distinct()
        )
        # The micro-batch has its own SparkSession, so configure both sessions.
        with small_splits(books_df.sparkSession), small_splits(transaction.spark):
            merge_books(
                transaction,
                books_df,
                calendar or get_stored_calendar(transaction),
                replay_books,
                utc_now(),
            )

    return start_stream(
        warehouse,
        "books",
        read_file_path_stream(warehouse.spark, inbox),
        merge_batch,
        interval,
    )


def start_workbooks_stream(
    warehouse: Warehouse,
    inbox: str,
    interval: str | None = None,
    sheet: str = DEFAULT_SHEET,
) -> StreamingQuery:
    """Land the most recently saved valid workbook for each ledger, regardless of arrival order."""

    def land_batch(transaction: Transaction, files_df: DataFrame) -> None:
        deduped_df = ensure_parallelism(files_df, "file_id").dropDuplicates(["file_id"])
        land_workbooks(
            transaction, deduped_df, sheet, newest_by=("saved_at", "file_id")
        )

    return start_stream(
        warehouse,
        "workbooks",
        read_inbox_stream(warehouse.spark, inbox, "workbook_files"),
        land_batch,
        interval,
    )


def _price_or_hold_receipts(
    transaction: Transaction,
    receipts_df: DataFrame,
    rates_df: DataFrame,
    calendar: Calendar | None,
    were_held: bool,
) -> int:
    calendar = calendar or get_stored_calendar(transaction)
    keyed_df = receipts_df.selectExpr(
        "*",
        f"{calendar.key('income_date')} AS date_id",
        f"{calendar.key('exchange_date')} AS exchange_date_id",
    )
    price_exprs = (
        f"try_cast({INCOME} AS {MONEY_TYPE}) AS income_value",
        f"try_cast({FX_GAIN} AS {MONEY_TYPE}) AS gain_value",
    )
    reason_expr = """
        CASE WHEN income_rate IS NULL THEN 'no_rate'
             WHEN income_usd IS NOT NULL AND income_value IS NULL OR gain_value IS NULL THEN 'too_large' END AS reason
    """
    counts = transaction.split(
        lookup_rates(keyed_df, rates_df)
        .selectExpr("*", *price_exprs, _UNRATED_SALE_EXPR)
        .selectExpr("*", reason_expr),
        reject_if="reason IS NOT NULL",
        accepted=Destination(PRICED_RECEIPTS_TABLE, [*PRICED_COLUMNS, "open_sale"]),
        rejected=Destination(
            HELD_RECEIPTS_TABLE, [*receipts_df.columns, "reason"], append=not were_held
        ),
    )
    return counts["accepted"]


def start_receipts_stream(
    warehouse: Warehouse,
    inbox: str,
    rates_df: DataFrame,
    interval: str | None = None,
    calendar: Calendar | None = None,
) -> StreamingQuery:
    """Append each incoming book row to either the priced or the held receipts table.

    A held row's ``reason`` is no_rate, or too_large if its ruble amount overflows the money type.
    """

    def price_batch(transaction: Transaction, receipts_df: DataFrame) -> None:
        _price_or_hold_receipts(
            transaction, receipts_df, rates_df, calendar, were_held=False
        )

    return start_stream(
        warehouse,
        "receipts",
        read_inbox_stream(warehouse.spark, inbox, "income_book"),
        price_batch,
        interval,
    )


def release_held_receipts(
    warehouse: Warehouse, rates_df: DataFrame, calendar: Calendar | None = None
) -> int:
    """Move held receipts that can be priced with the given rates to the priced table, and return their count.

    Also backfills the gain of already priced receipts whose sale date had no rate then but has one now.
    """
    with scratch_scope(), warehouse.transaction() as transaction:
        open_sales_df = (
            transaction.read(PRICED_RECEIPTS_TABLE)
            .filter("open_sale IS NOT NULL")
            .select("*", "open_sale.*")
        )
        rated_df = with_rate(
            open_sales_df, rates_df, "exchange_date_id", "sale_rate"
        ).filter("sale_rate IS NOT NULL")
        updates_df = rated_df.selectExpr(
            *PRICED_COLUMNS[:-1],
            f"try_cast({FX_GAIN} AS {MONEY_TYPE}) AS gain_value",
            _UNRATED_SALE_EXPR,
        )
        transaction.upsert(
            PRICED_RECEIPTS_TABLE,
            updates_df.filter("gain_value IS NOT NULL"),
            [*BOOK_KEY, "row_id"],
        )
        held_df = transaction.read(HELD_RECEIPTS_TABLE).drop("reason")
        return _price_or_hold_receipts(
            transaction, held_df, rates_df, calendar, were_held=True
        )


def start_quarter_totals_stream(
    warehouse: Warehouse,
    inbox: str,
    rates_df: DataFrame,
    interval: str | None = None,
    calendar: Calendar | None = None,
) -> StreamingQuery:
    """Maintain quarter totals for each ledger's latest book. Rows may arrive out of order and across micro-batches.

    A quarter with only unrated lots is stored with a count of 0, so that even a book with no rated
    lots supersedes the totals of older books.
    """

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*LEDGER_QUARTER_KEY, "batch_id").agg(
            expr("sum(lot_count) AS lot_count"),
            expr(f"{total('income_value')} AS income_value"),
        )

    def upsert_totals(transaction: Transaction, lots_df: DataFrame) -> None:
        totals_df = aggregate_totals(lots_df)
        if not transaction.is_empty(BOOK_TOTALS_TABLE):
            incoming_df = materialize(totals_df)
            totals_df = aggregate_totals(
                incoming_df.unionByName(
                    transaction.read(BOOK_TOTALS_TABLE).join(
                        incoming_df, "ledger_id", "left_semi"
                    )
                )
            )
        transaction.upsert(
            BOOK_TOTALS_TABLE, keep_latest_batch(totals_df), ["ledger_id"]
        )

    calendar = calendar or get_stored_calendar(warehouse.snapshot())
    receipts_df = resolve_date_keys(
        read_inbox_stream(warehouse.spark, inbox, "income_book"), calendar
    )
    valued_df = lookup_rates(receipts_df, rates_df).selectExpr(
        "ledger_id",
        *quarter_columns("date_id"),
        "batch_id",
        "bigint(income_rate IS NOT NULL) AS lot_count",
        f"{LOT_VALUE} AS income_value",
    )
    return start_stream(warehouse, "quarter_totals", valued_df, upsert_totals, interval)


def read_live_quarter_totals(warehouse: Warehouse) -> DataFrame:
    """Return the totals maintained by :func:`start_quarter_totals_stream` for quarters with rated lots."""
    return warehouse.read(BOOK_TOTALS_TABLE).filter("lot_count > 0")
