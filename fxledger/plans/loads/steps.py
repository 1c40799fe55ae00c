"""The steps of a warehouse load. They share one transaction and one audit log."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from fxledger.concurrency import run_concurrently
from fxledger.functions.literals import literal
from fxledger.operators import history, rates
from fxledger.operators.books import CENTS_SCALE, is_outside_calendar, get_latest_books
from fxledger.operators.calendar import Calendar, build_dim_date
from fxledger.operators.changes import DeleteScope, stage_changes
from fxledger.operators.coverage import PERIOD_KEYS, find_combined_gap_periods
from fxledger.plans.calendar.store import CALENDAR_TABLE, get_stored_calendar
from fxledger.plans.history.store import BATCHES_TABLE, HISTORY_TABLE, merge_books
from fxledger.plans.intake.landing import land_workbooks, read_workbooks_as_books
from fxledger.plans.loads.facts import FACTS_TABLE, RATES_TABLE, write_facts
from fxledger.plans.rates.landing import (
    LANDED_QUOTES_TABLE,
    ingest_payloads,
    land_quotes,
)
from fxledger.schemas import FACT_SCHEMA, SCHEMAS
from fxledger.sources.rate_xml import explode_quotes
from fxledger.sources.tables import ensure_parallelism
from fxledger.storage.audit import RunLog, format_log_params, logger, utc_now
from fxledger.storage.files import small_splits
from fxledger.storage.scratch import scratch_scope
from fxledger.storage.warehouse import (
    Transaction,
    Warehouse,
    empty_table,
    create_local_df,
)

LANDED_BOOKS_TABLE = "landed_books"
RATE_PERIODS_TABLE = "rate_periods"

# A DataFrame of quotes, or a function that fetches quotes for the given ``first_day`` to ``last_day`` ranges.
QuoteSource = DataFrame | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadOptions:
    """Accounting rules for a load.

    Attributes:
        calendar: The date range to load. Defaults to the warehouse's stored calendar.
        cover_exchange_dates: Also fetch rates for sale dates, not only for the range of receipt dates.
        extend_last: Forward-fill the last quote to the end of its period, so that the latest income is priced.
        compare_scale: The number of decimal places compared to decide whether an edited amount creates a new version.
        delete_scope: Whether a book closes all of its ledger's missing lots, or only those within its own date range.
    """

    calendar: Calendar | None = None
    cover_exchange_dates: bool = False
    extend_last: bool = False
    compare_scale: int = CENTS_SCALE
    delete_scope: DeleteScope = "all"


@dataclass(frozen=True)
class Load:
    """A load in progress. Each step reads the output of earlier steps or loads, and logs its own writes."""

    transaction: Transaction
    log: RunLog
    now: datetime
    options: LoadOptions

    def register_batch(self, batch_id: int) -> None:
        """Insert the batch with this load's date and timestamp, unless it is already registered."""
        batch = {
            "batch_id": batch_id,
            "date_id": int(f"{self.now:%Y%m%d}"),
            "created_at": self.now,
        }
        batch_df = create_local_df(
            self.transaction.spark, SCHEMAS[BATCHES_TABLE], [batch]
        )
        self.transaction.append_missing(BATCHES_TABLE, batch_df, ["batch_id"])

    def fill_calendar(self) -> None:
        """Append the dates of the load's calendar that are missing from the calendar table."""
        with self.log.step("fill_calendar", table=CALENDAR_TABLE) as step:
            dim_date = build_dim_date(self.transaction.spark, self.options.calendar)
            step.row_count = self.transaction.append_missing(
                CALENDAR_TABLE, dim_date, ["date_id"]
            )["rows"]

    def read_workbooks(self, workbooks: DataFrame, sheet: str) -> DataFrame:
        """Return the books from each ledger's latest valid upload, and quarantine invalid uploads."""
        with self.log.step("read_workbooks", sheet=sheet) as step:
            counts = land_workbooks(
                self.transaction, ensure_parallelism(workbooks, "file_id"), sheet
            )
            step.row_count, step.info = counts["rows"], format_log_params(counts)
        return read_workbooks_as_books(self.transaction)

    def read_answers(self, payloads: DataFrame) -> DataFrame:
        """Return the USD quotes from recorded feed responses, and quarantine invalid responses."""
        with self.log.step("read_answers", where=rates.IS_USD):
            return explode_quotes(
                ingest_payloads(self.transaction, payloads.filter(rates.IS_USD))
            )

    def land_books(self, books: DataFrame) -> None:
        """Overwrite the landed books with each ledger's latest book, and warn about receipts outside the calendar."""
        calendar = self.options.calendar
        with self.log.step("land_books", table=LANDED_BOOKS_TABLE) as step:
            count_conditions = {
                "dropped": is_outside_calendar(calendar),
                "outside": f"NOT {calendar.holds('income_date')}",
            }
            counts = self.transaction.replace(
                LANDED_BOOKS_TABLE, get_latest_books(books), count=count_conditions
            )
            step.row_count, step.dropped_count = counts["rows"], counts["dropped"]
            step.info = format_log_params({"outside_calendar": counts["outside"]})
        if counts["outside"]:
            message = "%d receipts lie outside the calendar %s/%s and are not loaded; extend it to keep them"
            logger.warning(
                message, counts["outside"], calendar.first_day, calendar.last_day
            )

    def fetch_quotes(
        self, quotes: QuoteSource, batch_id: int | None, books: DataFrame | None = None
    ) -> None:
        """Find the months with missing rates for ``books`` (default: the landed books), and land their quotes."""
        transaction = self.transaction
        include_sales = self.options.cover_exchange_dates
        with self.log.step(
            "fetch_quotes", batch_id=batch_id, cover_exchange_dates=include_sales
        ) as step:
            books = transaction.read(LANDED_BOOKS_TABLE) if books is None else books
            periods = find_combined_gap_periods(
                books,
                transaction.read(RATES_TABLE),
                self.options.calendar,
                include_sales,
            )
            audit_columns = [
                f"bigint({literal(batch_id)}) AS batch_id",
                f"{literal(self.now)} AS created_at",
            ]
            period_count = transaction.replace(
                RATE_PERIODS_TABLE,
                periods.selectExpr("*", *PERIOD_KEYS, *audit_columns),
            )["rows"]

            # Request one extra day: a quote on that day confirms that the period's last quote is valid until the period ends.
            date_ranges = transaction.read(RATE_PERIODS_TABLE).selectExpr(
                "first_day", "date_add(last_day, 1) AS last_day"
            )
            if not period_count:
                quotes = empty_table(transaction.spark, SCHEMAS["rate_quotes"])
            elif callable(quotes):
                quotes = quotes(date_ranges)
            counts = land_quotes(
                transaction,
                rates.filter_by_periods(
                    quotes.filter(rates.IS_USD), date_ranges, "quote_date"
                ),
            )
            step.row_count, step.dropped_count = counts["accepted"], 0
            step.info = format_log_params(
                {"periods": period_count, "conflicting_days": counts["rejected"]}
            )

    def merge_rates(self, batch_id: int | None) -> None:
        """Forward-fill the landed quotes into daily rates for the planned periods, and upsert them into the rates table."""
        transaction = self.transaction
        options = self.options
        with self.log.step(
            "merge_rates", batch_id=batch_id, extend_last=options.extend_last
        ) as step:
            step.row_count = step.dropped_count = 0
            if transaction.is_empty(LANDED_QUOTES_TABLE):
                return
            filled_rates = rates.forward_fill(
                transaction.read(LANDED_QUOTES_TABLE),
                options.calendar,
                options.extend_last,
            )
            daily_rates = rates.filter_by_periods(
                filled_rates, transaction.read(RATE_PERIODS_TABLE)
            )
            stored_rates = transaction.read(RATES_TABLE)
            merged_rates = rates.upsert_rates(
                stored_rates, daily_rates, batch_id, self.now
            )
            counts = transaction.replace(
                RATES_TABLE,
                merged_rates,
                columns=stored_rates.columns,
                count={"written": "just_written"},
            )
            step.row_count = counts["written"]

    def merge_history(self, batch_id: int | None = None) -> None:
        """Merge the landed books into the history under ``batch_id`` (default: each book's own batch id)."""
        transaction = self.transaction
        options = self.options
        scale = options.compare_scale
        scope = options.delete_scope
        with self.log.step(
            "merge_history", batch_id=batch_id, compare_scale=scale, delete_scope=scope
        ) as step:
            books = transaction.read(LANDED_BOOKS_TABLE)
            detect_changes = partial(stage_changes, scale=scale, delete_scope=scope)
            counts = merge_books(
                transaction,
                books,
                options.calendar,
                detect_changes,
                self.now,
                batch_id,
                again=True,
            )
            step.row_count, step.dropped_count, step.info = (
                counts["inserted"] + counts["closed"],
                0,
                format_log_params(counts),
            )

    def fill_facts(self) -> None:
        """Rebuild the fact table, and count the current lots that have no rate."""
        with self.log.step("fill_facts", table=FACTS_TABLE) as step:
            current_lots = history.get_current_versions(
                self.transaction.read(HISTORY_TABLE)
            )
            write_task = partial(write_facts, self.transaction, self.now)
            counts, lot_count = run_concurrently(
                self.transaction.spark, write_task, current_lots.count
            )
            step.row_count, step.dropped_count = (
                counts["rows"],
                lot_count - counts["priced"],
            )


@contextmanager
def open_load(
    warehouse: Warehouse,
    name: str,
    now: datetime | None = None,
    options: LoadOptions = LoadOptions(),
) -> Iterator[Load]:
    """Yield a load whose writes are committed atomically on exit. The audit log is written even if a step fails."""
    now = now or utc_now()
    options = replace(
        options, calendar=options.calendar or get_stored_calendar(warehouse.snapshot())
    )
    log = RunLog(warehouse)
    with (
        log.step(name, now=now, **asdict(options.calendar)),
        small_splits(warehouse.spark),
        scratch_scope(),
        warehouse.transaction() as transaction,
    ):
        for table in (BATCHES_TABLE, RATES_TABLE, HISTORY_TABLE):
            transaction.create(table, SCHEMAS[table])
        transaction.create(FACTS_TABLE, FACT_SCHEMA)
        yield Load(transaction, log, now, options)
