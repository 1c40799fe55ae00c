"""Streaming ingestion of rate feed payloads and quotes. Target tables have at most one row per currency and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from fxledger.operators.calendar import Calendar
from fxledger.operators.rates import QUOTE_KEY, forward_fill, filter_valid_quotes
from fxledger.plans.calendar.store import get_stored_calendar
from fxledger.plans.rates.landing import ingest_payloads
from fxledger.sources.rate_xml import explode_quotes
from fxledger.storage.warehouse import Transaction, Warehouse
from fxledger.streaming.runner import read_inbox_stream, start_stream

FEED_QUOTES_TABLE = "feed_quotes"
LATEST_QUOTES_TABLE = "newest_quotes"
LIVE_RATES_TABLE = "live_rates"


def _upsert_latest_quotes(
    transaction: Transaction,
    table: str,
    quotes_df: DataFrame,
    order_columns: Sequence[str],
) -> None:
    """Upsert quotes, keeping the stored or incoming row that ranks highest by ``order_columns`` for each key."""
    incoming_df = filter_valid_quotes(quotes_df).select(*QUOTE_KEY, *order_columns)
    latest_df = (
        incoming_df.unionByName(transaction.read_or_empty(table, incoming_df))
        .distinct()
        .groupBy(*QUOTE_KEY)
        .agg(expr(f"max(struct({', '.join(order_columns)})) AS newest"))
    )
    transaction.replace(table, latest_df.select(*QUOTE_KEY, "newest.*"))


def start_payloads_stream(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the most recently fetched quote per currency and day, and quarantine invalid payloads."""

    def upsert_batch(transaction: Transaction, payloads_df: DataFrame) -> None:
        quotes_df = explode_quotes(ingest_payloads(transaction, payloads_df))
        _upsert_latest_quotes(
            transaction,
            FEED_QUOTES_TABLE,
            quotes_df,
            ["fetched_at", "payload_id", "rate"],
        )

    return start_stream(
        warehouse,
        "payloads",
        read_inbox_stream(warehouse.spark, inbox, "rate_payloads"),
        upsert_batch,
        interval,
    )


def start_quotes_stream(
    warehouse: Warehouse,
    inbox: str,
    interval: str | None = None,
    calendar: Calendar | None = None,
) -> StreamingQuery:
    """Maintain daily rates per currency. A late or corrected quote updates the days up to the next quote."""

    def refresh_daily_rates(transaction: Transaction, quotes_df: DataFrame) -> None:
        _upsert_latest_quotes(
            transaction, LATEST_QUOTES_TABLE, quotes_df, ["fetched_at", "rate"]
        )
        daily_df = forward_fill(
            transaction.read(LATEST_QUOTES_TABLE),
            calendar or get_stored_calendar(transaction),
        ).drop("day")
        changed_df = daily_df.join(
            transaction.read_or_empty(LIVE_RATES_TABLE, daily_df),
            daily_df.columns,
            "left_anti",
        )
        transaction.upsert(LIVE_RATES_TABLE, changed_df, ["currency", "date_id"])

    return start_stream(
        warehouse,
        "quotes",
        read_inbox_stream(warehouse.spark, inbox, "rate_quotes"),
        refresh_daily_rates,
        interval,
    )
