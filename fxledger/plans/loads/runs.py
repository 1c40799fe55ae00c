"""Entry points for warehouse loads. Each load commits all of its tables atomically."""

from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.concurrency import run_concurrently
from fxledger.functions.dates import date_key
from fxledger.functions.literals import literal
from fxledger.functions.money import TOTAL_TYPE, cast_to_total
from fxledger.operators.calendar import Calendar
from fxledger.operators.changes import replay_books
from fxledger.operators.history import roll_back
from fxledger.operators.valuation import (
    QUARTER_KEY,
    join_calendar_quarters,
    quarter_totals,
)
from fxledger.plans.calendar.store import get_stored_calendar
from fxledger.plans.history.store import (
    BATCHES_TABLE,
    HISTORY_TABLE,
    MERGED_BOOKS_TABLE,
    get_latest_batch_id,
    merge_books,
    next_batch_id,
)
from fxledger.plans.loads.facts import FACTS_TABLE, refresh_facts
from fxledger.plans.loads.steps import Load, LoadOptions, QuoteSource, open_load
from fxledger.sources.rate_feed import Feed, fetch_quotes
from fxledger.sources.workbooks import DEFAULT_SHEET
from fxledger.storage.audit import utc_now
from fxledger.storage.files import small_splits
from fxledger.storage.scratch import scratch_scope
from fxledger.storage.warehouse import Snapshot, Warehouse

BATCH_TOTALS_TABLE = "batch_totals"
BATCH_TOTALS_SCHEMA = f"batch_id BIGINT, calendar_year INT, calendar_quarter INT, fact_count BIGINT, income_value {TOTAL_TYPE}"
FINISHED_BATCHES_TABLE = "finished_batches"


class LoadStopped(Exception):
    """Raised when a load is cancelled before it commits."""


class FeedError(RuntimeError):
    """Raised when the rate feed returns no usable response for a required date range."""


def make_feed_quote_source(feed: Feed, today: date) -> QuoteSource:
    """Return a quote source that queries the feed for each period up to today. A failed fetch fails the load."""

    def fetch(periods: DataFrame) -> DataFrame:
        date_ranges = periods.filter(f"first_day <= {literal(today)}").selectExpr(
            f"{date_key('first_day')} AS request_id",
            "'USD' AS currency",
            "first_day",
            f"least(last_day, {literal(today)}) AS last_day",
        )
        quotes, failures = fetch_quotes(date_ranges, feed)
        if failure := failures.first():
            raise FeedError(
                f"no quotes for the period from {failure.request_id}: {failure.reason}"
            )
        return quotes

    return fetch


def run_extract(
    warehouse: Warehouse,
    books: DataFrame,
    quotes: QuoteSource,
    now: datetime | None = None,
    options: LoadOptions = LoadOptions(),
) -> int:
    """Register a batch, land the books and their missing quotes, and return the batch id."""
    with open_load(warehouse, "extract", now, options) as load:
        batch_id = next_batch_id(load.transaction)
        run_concurrently(
            warehouse.spark,
            lambda: load.land_books(books),
            lambda: load.fetch_quotes(quotes, batch_id, books),
            lambda: load.register_batch(batch_id),
        )
    return batch_id


def run_transform(
    warehouse: Warehouse,
    now: datetime | None = None,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Merge the data landed by the latest extract into the rates and history tables."""
    with open_load(warehouse, "transform", now, options) as load:
        batch_id = get_latest_batch_id(load.transaction)
        load.merge_rates(batch_id)
        load.merge_history(batch_id)


def rebuild_facts(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Rebuild the fact table from the stored history and rates, and return it."""
    with open_load(warehouse, "rebuild_facts", now) as load:
        load.fill_facts()
    return load.transaction.read(FACTS_TABLE)


def _merge_batch(
    load: Load, books: DataFrame, quotes: QuoteSource, batch_id: int
) -> None:
    """Run all steps before the fact rebuild. Once the books are landed, the rate and history merges are independent."""

    def refresh_rates() -> None:
        load.register_batch(batch_id)
        load.fetch_quotes(quotes, batch_id)
        load.merge_rates(batch_id)

    load.land_books(books)
    run_concurrently(
        load.transaction.spark, refresh_rates, lambda: load.merge_history(batch_id)
    )


def run_load(
    warehouse: Warehouse,
    books: DataFrame,
    quotes: QuoteSource,
    now: datetime | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Extract, transform and rebuild the facts as one new batch, and return the stored facts' quarterly totals."""
    with open_load(warehouse, "load", now, options) as load:
        _merge_batch(load, books, quotes, next_batch_id(load.transaction))
        load.fill_facts()
    return quarter_totals(load.transaction.read(FACTS_TABLE), load.options.calendar)


def load_with_retries(
    warehouse: Warehouse,
    books: DataFrame,
    sources_by_attempt: Mapping[int, QuoteSource],
) -> int | None:
    """Try the load with each quote source in turn, and return the successful attempt number, or None.

    A failed attempt writes only its audit log. If all attempts fail, the facts are rebuilt from the stored data.
    """
    for attempt, quotes in sources_by_attempt.items():
        with suppress(FeedError):
            with open_load(warehouse, "load") as load:
                batch_id = next_batch_id(load.transaction)
                # Fetch quotes first to fail fast, before any merge work is done.
                load.fetch_quotes(quotes, batch_id, books)
                load.register_batch(batch_id)
                load.land_books(books)
                run_concurrently(
                    warehouse.spark,
                    lambda: load.merge_rates(batch_id),
                    lambda: load.merge_history(batch_id),
                )
                load.fill_facts()
            return attempt
    rebuild_facts(warehouse)
    return None


def read_published_totals(warehouse: Warehouse) -> DataFrame:
    """Return each ledger's quarterly totals from the current snapshot of the facts and the calendar."""
    snapshot = warehouse.snapshot()
    return quarter_totals(snapshot.read(FACTS_TABLE), get_stored_calendar(snapshot))


def load_pending_batches(
    warehouse: Warehouse,
    books: DataFrame,
    quotes: QuoteSource,
    options: LoadOptions = LoadOptions(),
    should_stop: Callable[[int], bool] | None = None,
) -> DataFrame:
    """Load each pending batch of books in id order, and return the totals recorded after each finished batch.

    A batch is marked finished in the same commit as its data, so a restart neither skips nor reprocesses it.
    ``should_stop`` is called with the batch id before the facts are rebuilt; if it returns True, that load is
    aborted with :class:`LoadStopped`.
    """
    with warehouse.transaction() as transaction:
        transaction.create(BATCH_TOTALS_TABLE, BATCH_TOTALS_SCHEMA)
    finished_ids = transaction.marks.get(FINISHED_BATCHES_TABLE, [])
    # Safe to collect: there is only one id per load.
    batch_ids = {row.batch_id for row in books.select("batch_id").distinct().collect()}
    for batch_id in sorted(batch_ids.difference(finished_ids)):
        with open_load(warehouse, "load", options=options) as load:
            _merge_batch(
                load, books.filter(f"batch_id = {literal(batch_id)}"), quotes, batch_id
            )
            if should_stop and should_stop(batch_id):
                raise LoadStopped(
                    f"batch {batch_id} was stopped before its facts were rebuilt"
                )
            load.fill_facts()
            load.transaction.append(
                BATCH_TOTALS_TABLE, _compute_batch_totals(load, batch_id)
            )
            finished_ids = load.transaction.marks[FINISHED_BATCHES_TABLE] = [
                *finished_ids,
                batch_id,
            ]
    return warehouse.read(BATCH_TOTALS_TABLE)


def _compute_batch_totals(load: Load, batch_id: int) -> DataFrame:
    return (
        join_calendar_quarters(
            load.transaction.read(FACTS_TABLE), load.options.calendar
        )
        .groupBy(*QUARTER_KEY)
        .agg(
            expr("count(*) AS fact_count"),
            expr(f"{cast_to_total('sum(income_value)')} AS income_value"),
        )
        .selectExpr(f"{literal(batch_id)} AS batch_id", "*")
    )


def find_restore_point(snapshot: Snapshot, before: datetime) -> int | None:
    """Return the id of the latest batch created before the given time, or None."""
    return (
        snapshot.read(BATCHES_TABLE)
        .filter(f"created_at < {literal(before)}")
        .selectExpr("max(batch_id)")
        .first()[0]
    )


def undo_batches(warehouse: Warehouse, before: datetime) -> DataFrame:
    """Roll back the history and facts to the latest batch created before the given time.

    Later batches are no longer marked as merged, so :func:`load_pending_batches` or the book stream can reprocess them.
    Returns the restored history with an additional ``reopened`` column.
    """
    with warehouse.transaction() as transaction:
        restore_point = find_restore_point(transaction, before)
        restored = roll_back(transaction.read(HISTORY_TABLE), restore_point)
        transaction.rewrite(HISTORY_TABLE, lambda _: restored.drop("reopened"))
        refresh_facts(transaction)
        for table, batch_column in (
            (BATCH_TOTALS_TABLE, "batch_id"),
            (MERGED_BOOKS_TABLE, "merged_in"),
        ):
            if transaction.has(table):
                transaction.replace(
                    table,
                    transaction.read(table).filter(
                        f"{batch_column} <= {literal(restore_point)}"
                    ),
                )
        finished_ids = (
            []
            if restore_point is None
            else transaction.marks.get(FINISHED_BATCHES_TABLE, [])
        )
        transaction.marks[FINISHED_BATCHES_TABLE] = [
            batch_id for batch_id in finished_ids if batch_id <= restore_point
        ]
    return restored


def replace_history(
    warehouse: Warehouse, books: DataFrame, calendar: Calendar
) -> DataFrame:
    """Rebuild the history and facts from scratch by replaying the given books, and return the new history."""
    with small_splits(
        warehouse.spark
    ), scratch_scope(), warehouse.transaction() as transaction:
        for table in (HISTORY_TABLE, MERGED_BOOKS_TABLE):
            transaction.tables.pop(table, None)
        merge_books(transaction, books, calendar, replay_books, utc_now())
        refresh_facts(transaction)
    return transaction.read(HISTORY_TABLE)


def bootstrap(
    warehouse: Warehouse,
    workbooks: DataFrame,
    payloads: DataFrame,
    sheet: str = DEFAULT_SHEET,
    now: datetime | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Initialize a warehouse with raw workbooks and feed responses as batch 1, and return the quarterly totals."""
    if not warehouse.snapshot().is_empty(BATCHES_TABLE):
        raise ValueError(f"the warehouse at {warehouse.root} has been loaded before")
    with open_load(warehouse, "bootstrap", now, options) as load:
        books, quotes, _ = run_concurrently(
            warehouse.spark,
            lambda: load.read_workbooks(workbooks, sheet),
            lambda: load.read_answers(payloads),
            load.fill_calendar,
        )
        _merge_batch(load, books, quotes, batch_id=1)
        load.fill_facts()
    return quarter_totals(load.transaction.read(FACTS_TABLE), load.options.calendar)
