"""Jobs that stage, merge, rebuild and audit the income history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fxledger.operators import books, history, versions
from fxledger.operators.calendar import Calendar
from fxledger.operators.changes import replay_books, stage_changes
from fxledger.operators.ordering import assign_ids
from fxledger.plans.calendar.store import resolve_calendar
from fxledger.plans.history.store import BATCHES_TABLE, HISTORY_TABLE
from fxledger.plans.loads import runs
from fxledger.plans.loads.steps import LoadOptions, open_load
from fxledger.plans.workspace import open_guarded_copy, open_working_copy
from fxledger.schemas import LOT_KEY, LOT_VALUE_COLUMNS, SCHEMAS
from fxledger.sources.tables import read_table, read_tables
from fxledger.storage.audit import RunLog, utc_now
from fxledger.storage.files import small_splits
from fxledger.storage.scratch import materialize
from fxledger.storage.warehouse import Warehouse, empty_table

# Default cutoff time for a dry-run rollback.
SIMULATION_TIME = datetime(2022, 7, 1)


def stage_income_lots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Stage landed receipts as numbered lots and log how many have no usable date.

    Lots are numbered from 1 per book and day, in book row order. Receipts dated outside the calendar are
    dropped; a sale dated outside it is kept with a null date.
    """
    calendar = calendar or resolve_calendar(spark, output_dir, data_dir)
    books_df = read_table(spark, data_dir, "income_book")
    with RunLog(Warehouse(spark, output_dir)).step(
        "stage_lots", source=data_dir
    ) as step:
        total_count, dropped_count = books_df.selectExpr(
            "count(*)", f"count_if({books.is_outside_calendar(calendar)})"
        ).first()
        step.row_count, step.dropped_count = total_count - dropped_count, dropped_count
    return books.stage_lots(books_df, calendar)


def lot_hash_keys(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Compute the identity and content GUIDs that external systems use to reference each lot.

    ``natural_key`` hashes the day and position; ``version_key`` also hashes the values in cents. Neither includes
    the ledger or the batch, so a lot's keys are stable across books.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    hashed_df = books.with_hash_keys(
        books.stage_lots(read_table(spark, data_dir, "income_book"), calendar)
    )
    return hashed_df.select(
        "row_id", "ledger_id", "batch_id", "natural_key", "version_key"
    )


def assign_lot_ids(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Assign consecutive ids to the lots of the latest books, starting after the highest stored id.

    Ids are ordered by ledger, day and book row, so they do not depend on input partitioning.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    books_df, history_df = read_tables(spark, data_dir, "income_book", HISTORY_TABLE)
    lots_df = books.resolve_date_keys(
        books.get_latest_books(books_df, reread=True), calendar
    )
    numbered_df = assign_ids(
        lots_df,
        ["ledger_id", "date_id", "row_id"],
        "lot_id",
        after=history.max_version_id(history_df),
    )
    return numbered_df.select("row_id", "ledger_id", "lot_id")


def stage_income_changes(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Preview the versions that merging the latest books would insert and close.

    ``action`` is insert_new, insert_changed, close_changed or close_deleted. Inserts carry the values from the
    book; closures carry the values of the version being closed.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    books_df, history_df = read_tables(spark, data_dir, "income_book", HISTORY_TABLE)
    with small_splits(spark):
        receipts_df = books.resolve_date_keys(
            books.get_latest_books(books_df, reread=True), calendar
        )
        changes_df = materialize(stage_changes(receipts_df, history_df))
    inserts_df = changes_df.filter(history.IS_INSERT).selectExpr(
        "action", *LOT_KEY, "bigint(NULL) AS version_id", "batch_id", *LOT_VALUE_COLUMNS
    )
    closures_df = history.find_versions_to_close(history_df, changes_df).selectExpr(
        "action",
        *LOT_KEY,
        "version_id",
        "closing_batch_id AS batch_id",
        *LOT_VALUE_COLUMNS,
    )
    return inserts_df.unionByName(closures_df)


def merge_partial_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Merge books that cover only their own date range and return the current versions.

    Values are compared to four decimal places. Intended for traders who submit one year at a time: lots before a
    book's first receipt or after its last stay open.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, HISTORY_TABLE)
    is_new = col("version_id") > history.max_version_id(warehouse.read(HISTORY_TABLE))
    options = LoadOptions(calendar, compare_scale=4, delete_scope="range")
    with open_load(warehouse, "merge_partial_books", options=options) as load:
        load.land_books(read_table(spark, data_dir, "income_book"))
        load.merge_history()
    current_df = history.get_current_versions(warehouse.read(HISTORY_TABLE))
    return current_df.select(
        *LOT_KEY, "batch_id", is_new.alias("is_new"), *LOT_VALUE_COLUMNS
    )


def backfill_income_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    apply: bool = False,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Rebuild the history from all landed books in a single pass and return every version.

    The result is equivalent to loading the books sequentially into an empty warehouse. The backfill overwrites the
    existing history, so an explicitly specified warehouse is modified only if ``apply`` is set.
    """
    calendar = calendar or resolve_calendar(spark, output_dir, data_dir)
    books_df = read_table(spark, data_dir, "income_book")
    if target := open_guarded_copy(spark, data_dir, output_dir, apply)[1]:
        rebuilt_df = runs.replace_history(target, books_df, calendar)
    else:
        changes_df = replay_books(
            books.resolve_date_keys(books_df, calendar),
            empty_table(spark, SCHEMAS[HISTORY_TABLE]),
        )
        with small_splits(spark):
            rebuilt_df = history.build_new_versions(
                materialize(changes_df), after=0, now=utc_now()
            )
    return rebuilt_df.select(*LOT_KEY, "batch_id", "end_batch_id", *LOT_VALUE_COLUMNS)


def roll_back_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    apply: bool = False,
    before: datetime | None = None,
) -> DataFrame:
    """Roll the history back to the last batch created before the given time and flag reopened versions.

    Later versions are deleted and later closures are reverted. If there is no such batch, the history becomes empty.
    An explicitly specified warehouse, including its facts, is modified only if ``apply`` is set, which also requires
    ``before``.
    """
    if apply and not before:
        raise ValueError("give the time before which batches are kept")
    before = before or SIMULATION_TIME
    tables, target = open_guarded_copy(
        spark, data_dir, output_dir, apply, HISTORY_TABLE, BATCHES_TABLE
    )
    if target:
        restored_df = runs.undo_batches(target, before)
    else:
        restored_df = history.roll_back(
            tables.read(HISTORY_TABLE), runs.find_restore_point(tables, before)
        )
    return restored_df.select(
        "version_id", *LOT_KEY, "batch_id", "end_batch_id", "changed_at", "reopened"
    )


def history_as_of_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger's lot count and USD total as of every batch.

    There is one row per registered batch at which the ledger had active lots, even if the batch did not change them.
    """
    return versions.compute_ledger_snapshots(
        *read_tables(spark, data_dir, HISTORY_TABLE, BATCHES_TABLE)
    )


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots with overlapping or inverted validity ranges, which indicate concurrent loads.

    Returns no rows for a consistent history. Gaps between a lot's versions are allowed.
    """
    return versions.find_inconsistent_lots(read_table(spark, data_dir, HISTORY_TABLE))


def batch_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lots added, changed, removed and restored per batch and ledger.

    ``usd_change`` is the batch's net change in USD received.
    """
    return versions.summarize_batch_changes(read_table(spark, data_dir, HISTORY_TABLE))


def lot_revision_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of the changes between consecutive versions of each lot.

    Values are compared to four decimal places. ``after_pause`` flags a lot that was absent from the book between
    the two versions.
    """
    return versions.build_revision_trail(read_table(spark, data_dir, HISTORY_TABLE))
