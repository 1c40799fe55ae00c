"""Streaming jobs that process a source table's available files and return the resulting table.

Jobs are incremental: a rerun with the same ``output_dir`` reads only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fxledger.operators.calendar import Calendar
from fxledger.operators.combine import lookup
from fxledger.operators.history import max_version_id
from fxledger.operators.rates import fill_missing_rates
from fxledger.plans.calendar.store import resolve_calendar
from fxledger.plans.history.store import HISTORY_TABLE
from fxledger.plans.intake.landing import WORKBOOK_INDEX_TABLE
from fxledger.plans.workspace import open_working_copy
from fxledger.schemas import LOT_KEY, LOT_VALUE_COLUMNS
from fxledger.sources.tables import read_table, read_tables, table_location
from fxledger.storage.warehouse import Warehouse
from fxledger.streaming import books, rates, run_log


def stream_income_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Merge each incoming book into the history table exactly once, in batch order, and return all versions.

    ``stored_version_id`` is null for versions inserted by the stream.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, HISTORY_TABLE)
    books.start_books_stream(
        warehouse, table_location(data_dir, "income_book"), calendar=calendar
    ).awaitTermination()
    version_id = col("version_id")
    is_preexisting = version_id <= max_version_id(
        read_table(spark, data_dir, HISTORY_TABLE)
    )
    return warehouse.read(HISTORY_TABLE).select(
        when(is_preexisting, version_id).alias("stored_version_id"),
        *LOT_KEY,
        "batch_id",
        "end_batch_id",
        *LOT_VALUE_COLUMNS
    )


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land uploaded workbooks as they arrive, and return the current file for each ledger.

    The most recently saved valid file takes precedence, even if an older one arrives later.
    """
    warehouse = Warehouse(spark, output_dir)
    books.start_workbooks_stream(
        warehouse, table_location(data_dir, "workbook_files")
    ).awaitTermination()
    return warehouse.read(WORKBOOK_INDEX_TABLE)


def stream_priced_receipts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Price book rows as they arrive, hold those without a rate, and return the priced rows.

    Every row is written to exactly one of the two tables, even across restarts.
    """
    calendar = calendar or resolve_calendar(spark, output_dir, data_dir)
    warehouse = Warehouse(spark, output_dir)
    inbox = table_location(data_dir, "income_book")
    stored_rates_df = read_table(spark, data_dir, "daily_rates")
    books.start_receipts_stream(
        warehouse, inbox, stored_rates_df, calendar=calendar
    ).awaitTermination()
    return warehouse.read(books.PRICED_RECEIPTS_TABLE).select(*books.PRICED_COLUMNS)


def price_held_receipts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Use published quotes to price the book rows that were held because they had no stored rate.

    New files are processed first. Rows dated after the last quote stay held, since their rate may still be published.
    Previously priced rows have their gain backfilled if the sale now has a rate. Returns the released rows.
    """
    calendar = calendar or resolve_calendar(spark, output_dir, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stored_rates_df, quotes_df = read_tables(
        spark, data_dir, "daily_rates", "rate_quotes"
    )
    inbox = table_location(data_dir, "income_book")
    books.start_receipts_stream(
        warehouse, inbox, stored_rates_df, calendar=calendar
    ).awaitTermination()
    held_ids_df = warehouse.read(books.HELD_RECEIPTS_TABLE).select("row_id")
    books.release_held_receipts(
        warehouse, fill_missing_rates(stored_rates_df, quotes_df, calendar), calendar
    )
    return lookup(
        warehouse.read(books.PRICED_RECEIPTS_TABLE),
        held_ids_df,
        ["row_id"],
        "left_semi",
    ).select(*books.PRICED_COLUMNS)


def stream_quarter_income(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Keep each ledger's quarter totals in sync with its latest book.

    A newer book supersedes all totals of the previous one, including those for quarters it doesn't contain.
    """
    calendar = calendar or resolve_calendar(spark, output_dir, data_dir)
    warehouse = Warehouse(spark, output_dir)
    inbox = table_location(data_dir, "income_book")
    stored_rates_df = read_table(spark, data_dir, "daily_rates")
    books.start_quarter_totals_stream(
        warehouse, inbox, stored_rates_df, calendar=calendar
    ).awaitTermination()
    return books.read_live_quarter_totals(warehouse)


def stream_rate_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse rate feed payloads as they arrive, and return the most recently fetched quote per currency and day.

    Invalid payloads are quarantined, and a late-arriving payload never overwrites a more recently fetched one.
    """
    warehouse = Warehouse(spark, output_dir)
    rates.start_payloads_stream(
        warehouse, table_location(data_dir, "rate_payloads")
    ).awaitTermination()
    return warehouse.read(rates.FEED_QUOTES_TABLE).select(
        "currency", "quote_date", "rate", "payload_id", "fetched_at"
    )


def stream_daily_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Forward-fill and update each currency's daily rates as quotes arrive.

    Unlike a batch load, the stream resolves conflicting quotes for a day by keeping the most recently fetched one.
    """
    calendar = calendar or resolve_calendar(spark, output_dir, data_dir)
    warehouse = Warehouse(spark, output_dir)
    rates.start_quotes_stream(
        warehouse, table_location(data_dir, "rate_quotes"), calendar=calendar
    ).awaitTermination()
    return warehouse.read(rates.LIVE_RATES_TABLE)


def stream_run_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally count calls, failures and unfinished calls per day and step from the run log.

    Log rows may arrive weeks late, so a day's counts are never final.
    """
    warehouse = Warehouse(spark, output_dir)
    run_log.start_run_log_stream(
        warehouse, table_location(data_dir, "run_log")
    ).awaitTermination()
    return warehouse.read(run_log.RUN_HEALTH_TABLE)
