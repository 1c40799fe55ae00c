"""The single write path for merging books into the history table, shared by batch and streaming loads."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from fxledger.concurrency import run_concurrently
from fxledger.functions.literals import literal
from fxledger.operators.books import (
    BOOK_KEY,
    classify_incoming_books,
    resolve_date_keys,
)
from fxledger.operators.calendar import Calendar
from fxledger.operators.combine import lookup
from fxledger.operators.history import IS_INSERT, close_versions, build_new_versions
from fxledger.plans.calendar.store import record_calendar
from fxledger.schemas import SCHEMAS
from fxledger.storage.audit import logger
from fxledger.storage.files import Counts
from fxledger.storage.scratch import materialize_with_counts
from fxledger.storage.warehouse import Snapshot, Transaction

HISTORY_TABLE = "income_history"
BATCHES_TABLE = "load_batches"

# Tracks every merged book, with its source batch id and the batch id recorded on its changes.
MERGED_BOOKS_TABLE = "merged_books"

# Quarantined rows of books that arrived after a newer book for the same ledger.
# The transaction mark with the same name holds the number of such books.
LATE_BOOKS_TABLE = "late_books"

# Takes receipts and stored versions, and returns a change set.
CompareFn = Callable[[DataFrame, DataFrame], DataFrame]


def _get_column_max(snapshot: Snapshot, table: str, column: str) -> int | None:
    if snapshot.is_empty(table):
        return None
    max_row = (
        snapshot.read(table).select(column).orderBy(column, ascending=False).first()
    )
    return max_row[0] if max_row else None


def get_latest_batch_id(snapshot: Snapshot) -> int | None:
    """Return the highest registered batch id, or None if there are no batches."""
    return _get_column_max(snapshot, BATCHES_TABLE, "batch_id")


def next_batch_id(snapshot: Snapshot) -> int:
    """Return an id greater than every registered batch id and every unregistered one used in the history."""
    max_ids = [
        get_latest_batch_id(snapshot),
        _get_column_max(snapshot, MERGED_BOOKS_TABLE, "merged_in"),
    ]
    return (
        max((batch_id for batch_id in max_ids if batch_id is not None), default=0) + 1
    )


def merge_books(
    transaction: Transaction,
    book_rows_df: DataFrame,
    calendar: Calendar,
    compare_fn: CompareFn,
    now: datetime,
    batch_id: int | None = None,
    again: bool = False,
) -> Counts:
    """Merge a materialized table of complete books into the history.

    Changes are tagged with ``batch_id``, which defaults to each book's own batch id. A book never overwrites a newer
    one: it is skipped if already merged and quarantined otherwise. If ``again`` is set, each ledger's current book is
    reprocessed, which picks up an extended calendar or a correction under the same batch id.

    Returns the counts of ``inserted`` and ``closed`` versions and of ``late_books``.
    """
    record_calendar(transaction, calendar)
    transaction.create(HISTORY_TABLE, SCHEMAS[HISTORY_TABLE])
    batch_id_expr = "batch_id" if batch_id is None else literal(batch_id)
    receipts_df = resolve_date_keys(book_rows_df, calendar).selectExpr(
        "*", f"{batch_id_expr} AS merged_in"
    )
    book_keys_df, late_count = receipts_df.select(*BOOK_KEY, "merged_in").distinct(), 0

    if not transaction.is_empty(MERGED_BOOKS_TABLE):
        needs_merge = "standing IN ('new', 'current')" if again else "standing = 'new'"
        merged_books_df = transaction.read(MERGED_BOOKS_TABLE).join(
            book_keys_df, "ledger_id", "left_semi"
        )
        classified_df, counts = materialize_with_counts(
            classify_incoming_books(book_keys_df, merged_books_df),
            due=needs_merge,
            late="standing = 'late'",
            overruled=f"({needs_merge} AND merged_in = {batch_id_expr}) IS NOT TRUE OR ledger_id IS NULL OR batch_id IS NULL",
        )
        late_count = (
            _quarantine_late_books(
                transaction, book_rows_df, classified_df.filter("standing = 'late'")
            )
            if counts["late"]
            else 0
        )
        if not counts["due"]:
            return {"inserted": 0, "closed": 0, LATE_BOOKS_TABLE: late_count}
        book_keys_df = classified_df.filter(needs_merge).drop("standing")
        # This join is recomputed on every scan of the receipts, so skip it unless it drops a book or changes its merged_in.
        if counts["overruled"]:
            receipts_df = lookup(receipts_df.drop("merged_in"), book_keys_df, BOOK_KEY)

    def compute_changes() -> tuple[DataFrame, Counts]:
        incoming_df = receipts_df.selectExpr(
            "* EXCEPT (batch_id, merged_in)", "merged_in AS batch_id"
        )
        history_df = transaction.read_around(
            HISTORY_TABLE, book_keys_df.select("ledger_id")
        )
        return materialize_with_counts(
            compare_fn(incoming_df, history_df), changes="true", inserted=IS_INSERT
        )

    (changes_df, change_counts), last_id, _ = run_concurrently(
        transaction.spark,
        compute_changes,
        lambda: get_max_version_id(transaction),
        lambda: transaction.append(MERGED_BOOKS_TABLE, book_keys_df),
    )
    closed_count = (
        _apply_changes(transaction, changes_df, last_id, now)
        if change_counts["changes"]
        else 0
    )
    transaction.tables[HISTORY_TABLE] = replace(
        transaction.tables[HISTORY_TABLE], last_id=last_id + change_counts["inserted"]
    )
    return {
        "inserted": change_counts["inserted"],
        "closed": closed_count,
        LATE_BOOKS_TABLE: late_count,
    }


def get_max_version_id(snapshot: Snapshot) -> int:
    """Return the version id high-water mark. Each merge stores it in its commit so the next can avoid a table scan."""
    cached_id = snapshot.tables[HISTORY_TABLE].last_id
    return (
        (_get_column_max(snapshot, HISTORY_TABLE, "version_id") or 0)
        if cached_id is None
        else cached_id
    )


def _apply_changes(
    transaction: Transaction, changes_df: DataFrame, last_id: int, now: datetime
) -> int:
    """Rewrite the buckets of the changed ledgers in a single pass and return the number of versions closed."""
    inserts_df = build_new_versions(changes_df, last_id, now)

    def merge_versions(history_df: DataFrame) -> DataFrame:
        return close_versions(history_df, changes_df, now).unionByName(
            inserts_df, allowMissingColumns=True
        )

    ledger_ids_df = changes_df.select("ledger_id")
    return transaction.rewrite(
        HISTORY_TABLE,
        merge_versions,
        ledger_ids_df,
        {"closed": "just_closed"},
        inserts_df.columns,
    )["closed"]


def _quarantine_late_books(
    transaction: Transaction, book_rows_df: DataFrame, late_books_df: DataFrame
) -> int:
    """Quarantine the rows of late-arriving books not already in quarantine and return the number of books added."""
    quarantined_df = (
        transaction.read_or_empty(LATE_BOOKS_TABLE, book_rows_df)
        .select(*BOOK_KEY)
        .distinct()
    )
    new_late_df, counts = materialize_with_counts(
        late_books_df.join(quarantined_df, list(BOOK_KEY), "left_anti"), books="true"
    )
    if counts["books"]:
        transaction.append(
            LATE_BOOKS_TABLE,
            lookup(book_rows_df, new_late_df, BOOK_KEY, "left_semi").select(
                book_rows_df.columns
            ),
        )
        transaction.marks[LATE_BOOKS_TABLE] = (
            transaction.marks.get(LATE_BOOKS_TABLE, 0) + counts["books"]
        )
        logger.warning(
            "%d books came after a newer one of their ledger; see the table %s",
            counts["books"],
            LATE_BOOKS_TABLE,
        )
    return counts["books"]
