"""Warehouse load jobs."""

from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fxledger.functions.money import MONEY_TYPE
from fxledger.operators import rates
from fxledger.operators.calendar import Calendar
from fxledger.operators.combine import full_join
from fxledger.operators.history import max_version_id
from fxledger.operators.spans import explode_span_days
from fxledger.operators.valuation import LEDGER_QUARTER_KEY
from fxledger.plans.calendar.store import store_calendar, get_stored_calendar
from fxledger.plans.history.store import (
    BATCHES_TABLE,
    HISTORY_TABLE,
    get_latest_batch_id,
)
from fxledger.plans.intake.landing import (
    load_sheets,
    load_workbooks,
    read_submitted_books,
)
from fxledger.plans.loads import runs
from fxledger.plans.loads.facts import RATES_TABLE
from fxledger.plans.loads.steps import RATE_PERIODS_TABLE, LoadOptions, open_load
from fxledger.plans.rates.landing import LANDED_QUOTES_TABLE
from fxledger.plans.views import create_views
from fxledger.plans.workspace import open_working_copy
from fxledger.schemas import LOT_KEY, LOT_VALUE_COLUMNS
from fxledger.sources.rate_feed import make_feeds_by_attempt
from fxledger.sources.tables import read_table, read_tables
from fxledger.storage.audit import read_last_run
from fxledger.storage.warehouse import Warehouse


def extract_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Start a batch by landing the latest books and fetching quotes for months with missing rates.

    The published tables are the input to the transform stage. Returns each planned period with its quotes, or a
    single row with null quote columns if it has none.
    """
    warehouse = open_working_copy(
        spark, data_dir, output_dir, BATCHES_TABLE, RATES_TABLE
    )
    books_df, quotes_df = read_tables(spark, data_dir, "income_book", "rate_quotes")
    runs.run_extract(warehouse, books_df, quotes_df, options=LoadOptions(calendar))
    periods_df = warehouse.read(RATE_PERIODS_TABLE)
    requested_days_df = explode_span_days(
        periods_df.selectExpr(
            "start_date_id", "first_day", "date_add(last_day, 1) AS last_day"
        )
    )
    quotes_df = requested_days_df.join(
        warehouse.read(LANDED_QUOTES_TABLE), expr("quote_date = day")
    )
    return periods_df.join(quotes_df, "start_date_id", "left").select(
        "batch_id", "start_date_id", "end_date_id", "quote_date", "rate"
    )


def transform_daily_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Reload the months in which the books have missing rates and return the rate table with each day's merge action.

    Entire months are reloaded, which also corrects any stale rates in them. ``action`` is inserted, updated or
    kept.
    """
    warehouse = open_working_copy(
        spark, data_dir, output_dir, BATCHES_TABLE, RATES_TABLE
    )
    books_df, quotes_df = read_tables(spark, data_dir, "income_book", "rate_quotes")
    previous_rates_df = warehouse.read(RATES_TABLE)
    with open_load(warehouse, "transform_rates", options=LoadOptions(calendar)) as load:
        batch_id = get_latest_batch_id(load.transaction)
        load.fetch_quotes(quotes_df, batch_id, books_df)
        load.merge_rates(batch_id)
    return rates.classify_rate_actions(previous_rates_df, warehouse.read(RATES_TABLE))


def transform_income_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Merge each ledger's latest book into the history (SCD Type 2) and return all versions, flagging the new ones.

    Changed lots get a new version and lots missing from the book are closed, both tagged with the book's batch id.
    No rows are deleted, and the merge is idempotent.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, HISTORY_TABLE)
    is_new = col("version_id") > max_version_id(warehouse.read(HISTORY_TABLE))
    with open_load(
        warehouse, "transform_history", options=LoadOptions(calendar)
    ) as load:
        load.land_books(read_table(spark, data_dir, "income_book"))
        load.merge_history()
    return warehouse.read(HISTORY_TABLE).select(
        "version_id",
        is_new.alias("is_new"),
        *LOT_KEY,
        "batch_id",
        "end_batch_id",
        *LOT_VALUE_COLUMNS
    )


def fill_fact_income(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table with each current lot's income and exchange gain, if any, in rubles.

    Both facts are booked on the receipt date. Lots without a rate produce no facts and are counted in the run log.
    """
    facts_df = runs.rebuild_facts(
        open_working_copy(spark, data_dir, output_dir, HISTORY_TABLE, RATES_TABLE)
    )
    return facts_df.drop("created_at", "calendar_year").withColumn(
        "income_value", col("income_value").cast(MONEY_TYPE)
    )


def run_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Run an end-to-end incremental load and return quarterly totals per ledger.

    Lands the latest books, fetches missing rates, merges the rates and history, and rebuilds the facts.
    The load commits atomically, so readers see no changes if a step fails.
    """
    warehouse = open_working_copy(
        spark, data_dir, output_dir, BATCHES_TABLE, RATES_TABLE, HISTORY_TABLE
    )
    books_df, quotes_df = read_tables(spark, data_dir, "income_book", "rate_quotes")
    return runs.run_load(warehouse, books_df, quotes_df, options=LoadOptions(calendar))


def audit_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Run an end-to-end incremental load and return its audit log.

    The log has one row for the load and one for each of its five steps, with written and dropped row counts.
    """
    warehouse = open_working_copy(
        spark, data_dir, output_dir, BATCHES_TABLE, RATES_TABLE, HISTORY_TABLE
    )
    books_df, quotes_df = read_tables(spark, data_dir, "income_book", "rate_quotes")
    runs.run_load(warehouse, books_df, quotes_df, options=LoadOptions(calendar))
    return read_last_run(warehouse)


def resume_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Simulate failure recovery: load all landed batches in order, interrupt the last one midway, and restart.

    Returns the fact count and income per quarter after each batch, which the interruption must not affect. To load
    pending batches without the simulated failure, call :func:`.runs.load_pending_batches`.
    """
    warehouse = open_working_copy(
        spark, data_dir, output_dir, BATCHES_TABLE, RATES_TABLE, HISTORY_TABLE
    )
    books_df, quotes_df = read_tables(spark, data_dir, "income_book", "rate_quotes")
    last_batch_id = books_df.selectExpr("max(batch_id)").first()[0]
    options = LoadOptions(calendar)
    with suppress(runs.LoadStopped):
        runs.load_pending_batches(
            warehouse,
            books_df,
            quotes_df,
            options,
            should_stop=lambda batch_id: batch_id == last_batch_id,
        )
    return runs.load_pending_batches(
        Warehouse(spark, warehouse.root), books_df, quotes_df, options
    )


def bootstrap_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Build a new warehouse from Excel uploads and recorded feed responses, and return its quarterly totals.

    Creates the calendar and all tables, quarantines unreadable input and publishes the rest as batch 1.
    """
    workbooks_df, payloads_df = read_tables(
        spark, data_dir, "workbook_files", "rate_payloads"
    )
    return runs.bootstrap(
        Warehouse(spark, output_dir),
        workbooks_df,
        payloads_df,
        options=LoadOptions(calendar),
    )


def onboard_new_ledgers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Load workbooks and text sheets into an existing warehouse stage by stage, and return all quarterly totals.

    If a ledger has both, its workbook takes precedence. The extract, transform and fact stages commit separately.
    """
    warehouse = open_working_copy(
        spark, data_dir, output_dir, BATCHES_TABLE, RATES_TABLE, HISTORY_TABLE
    )
    workbooks_df, sheets_df, quotes_df = read_tables(
        spark, data_dir, "workbook_files", "sheet_rows", "rate_quotes"
    )
    load_workbooks(warehouse, workbooks_df)
    load_sheets(warehouse, sheets_df)
    runs.run_extract(
        warehouse,
        read_submitted_books(warehouse.snapshot()),
        quotes_df,
        options=LoadOptions(calendar),
    )
    runs.run_transform(warehouse, options=LoadOptions(calendar))
    runs.rebuild_facts(warehouse)
    return runs.read_published_totals(warehouse)


def _load_from_recorded_responses(warehouse: Warehouse, data_dir: str) -> Column:
    books_df, responses_df = read_tables(
        warehouse.spark, data_dir, "income_book", "feed_answers"
    )
    sources_by_attempt = {
        attempt: runs.make_feed_quote_source(feed, date.max)
        for attempt, feed in make_feeds_by_attempt(responses_df).items()
    }
    return (
        lit(runs.load_with_retries(warehouse, books_df, sources_by_attempt))
        .cast("int")
        .alias("attempt")
    )


def load_from_rate_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run an end-to-end load against the recorded feed, retrying until the request for every date window succeeds.

    Returns quarterly totals per ledger with the ``attempt`` that succeeded. If all attempts fail, ``attempt`` is null
    and the totals reflect the unchanged history and rates.
    """
    warehouse = open_working_copy(
        spark, data_dir, output_dir, BATCHES_TABLE, RATES_TABLE, HISTORY_TABLE
    )
    attempt_col = _load_from_recorded_responses(warehouse, data_dir)
    return runs.read_published_totals(warehouse).select("*", attempt_col)


def open_calendar_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = 2018,
    last_year: int = 2023,
) -> DataFrame:
    """Run a load before and after extending the stored calendar, and compare the quarterly totals.

    The second load creates lots for receipts in the added years, resolves sales dated in those years and fetches their
    rates. Both loads run as in :func:`load_from_rate_feed`, and ``attempt`` refers to the second. The added years can
    then be queried through the ``quarter_income`` SQL view.
    """
    warehouse = open_working_copy(
        spark, data_dir, output_dir, BATCHES_TABLE, RATES_TABLE, HISTORY_TABLE
    )
    totals_dfs = []
    for calendar in (
        get_stored_calendar(warehouse.snapshot()),
        Calendar.of_years(first_year, last_year),
    ):
        store_calendar(warehouse, calendar.first_day, calendar.last_day)
        attempt_col = _load_from_recorded_responses(warehouse, data_dir)
        totals_dfs.append(runs.read_published_totals(warehouse))
    create_views(warehouse)
    before_df = totals_dfs[0].withColumnRenamed("income_value", "before_value")
    return full_join(before_df, totals_dfs[1], LEDGER_QUARTER_KEY).select(
        "*", attempt_col
    )
