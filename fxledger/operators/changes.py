"""Change detection between incoming books and the lot history.

The result is a change set: rows with an ``action``, a lot key, the ``batch_id`` that caused the change and, for
inserts, ``end_batch_id`` and the lot's values. A close action applies to all current versions of its lot.

Books are passed in as receipts from :func:`.books.resolve_date_keys`. Lot numbers are assigned in the same
shuffle that co-locates the receipts with the stored versions for their day.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.operators.books import (
    BOOK_KEY,
    CENTS_SCALE,
    get_book_order,
    comparison_exprs,
    number_lots,
)
from fxledger.operators.combine import lookup, union_all
from fxledger.operators.crowding import share_out
from fxledger.operators.history import get_current_versions
from fxledger.operators.ordering import detect_skewed_groups
from fxledger.schemas import LOT_KEY, LOT_VALUE_COLUMNS
from fxledger.storage.files import is_broadcastable
from fxledger.storage.scratch import materialize

DeleteScope = Literal["all", "range"]

_DAY_KEY = ("ledger_id", "date_id")

# Columns holding a lot's values, normalized for comparison.
_COMPARED_COLUMNS = tuple(f"compared_{name}" for name in LOT_VALUE_COLUMNS)

_MATCHES_VERSION_EXPR = (
    f"max(NOT in_book) OVER (PARTITION BY {', '.join([*LOT_KEY, *_COMPARED_COLUMNS])})"
)


def stage_changes(
    receipts: DataFrame,
    history: DataFrame,
    scale: int = CENTS_SCALE,
    delete_scope: DeleteScope = "all",
) -> DataFrame:
    """Compute the change set for one book per ledger.

    A lot is unchanged if it matches any of its current versions, with money rounded to ``scale`` places.
    Otherwise it produces ``insert_new``, or ``insert_changed`` and ``close_changed``. Current versions missing
    from the book produce ``close_deleted``; the ``range`` scope limits this to the book's date range.
    Ledgers with no incoming lots are unaffected.
    """
    if delete_scope not in ("all", "range"):
        raise ValueError(f"unknown delete scope {delete_scope!r}")
    book_bounds = materialize(
        receipts.groupBy("ledger_id").agg(
            F.expr("max(batch_id) AS batch_id"),
            F.expr("min(date_id) AS first_date_id"),
            F.expr("max(date_id) AS last_date_id"),
        )
    )
    current_versions = get_current_versions(history)
    if is_broadcastable(book_bounds):
        # Filter first so that a small batch only shuffles the history of its own ledgers.
        current_versions = current_versions.join(book_bounds, "ledger_id", "left_semi")
    changed_lots = union_all(
        map(
            _differing_lots,
            _align_receipts_and_versions(
                receipts, current_versions.drop("batch_id"), scale
            ),
        )
    )

    ledger_ids = receipts.select("ledger_id").unionByName(
        current_versions.select("ledger_id")
    )
    changed_lots = lookup(changed_lots, book_bounds, ["ledger_id"], count_in=ledger_ids)
    if delete_scope == "range":
        changed_lots = changed_lots.filter(
            "date_id >= first_date_id AND date_id <= last_date_id"
        )
    actions_expr = """
        CASE WHEN NOT stored THEN array('insert_new')
             WHEN NOT in_book THEN array('close_deleted')
             ELSE array('insert_changed', 'close_changed') END
    """
    return changed_lots.selectExpr(
        f"explode({actions_expr}) AS action",
        *LOT_KEY,
        "batch_id",
        "bigint(NULL) AS end_batch_id",
        *LOT_VALUE_COLUMNS,
    )


def replay_books(
    receipts: DataFrame, history: DataFrame, scale: int = CENTS_SCALE
) -> DataFrame:
    """Compute the change set for any number of books per ledger, applied in ascending batch order.

    This is equivalent to merging the books sequentially, but takes a single pass. Stored versions are treated as
    book 0 of each ledger.
    """
    book_order = materialize(get_book_order(receipts).drop("previous_batch_id"))
    baseline_books = book_order.filter("book_no = 1").selectExpr(
        "ledger_id", "0 AS book_no", "batch_id AS next_batch_id"
    )
    versions = lookup(
        get_current_versions(history).drop("batch_id"), baseline_books, ["ledger_id"]
    )
    unskewed, *skewed_dfs = _align_receipts_and_versions(
        lookup(receipts, book_order, BOOK_KEY), versions, scale
    )
    if history.isEmpty():
        flagged_dfs = [
            _mark_stored(entries, is_stored="false")
            for entries in (unskewed, *skewed_dfs)
        ]
    else:
        # On a skewed day a single lot may have many versions, so deduplicate them before each window.
        flagged_dfs = [
            _mark_stored(unskewed),
            *[_mark_stored(entries.distinct()).distinct() for entries in skewed_dfs],
        ]
    return union_all(map(_derive_version_changes, flagged_dfs))


def _align_receipts_and_versions(
    receipts: DataFrame, versions: DataFrame, scale: int
) -> list[DataFrame]:
    """Union receipts (``in_book``) and versions, each with its ``lot_order`` and comparison columns.

    The first DataFrame holds the unskewed days. It is partitioned by ledger and day, so numbering and grouping
    by lot need no further shuffle. Additional DataFrames hold any days that are too large for one task.
    """
    compared_exprs = [
        f"{expr} AS {name}"
        for name, expr in zip(_COMPARED_COLUMNS, comparison_exprs(scale))
    ]
    receipts = receipts.selectExpr("*", *compared_exprs, "true AS in_book")
    versions = versions.selectExpr(
        "*", *compared_exprs, "false AS in_book", "version_id AS row_id"
    ).selectExpr(
        *[
            name
            for name in receipts.columns
            if name not in ("batch_id", *LOT_VALUE_COLUMNS)
        ],
        "lot_order",
    )
    entries = receipts.unionByName(versions, allowMissingColumns=True)
    is_skewed_day, entry_count = detect_skewed_groups(
        entries, _DAY_KEY, ["in_book", "row_id"]
    )
    if not is_skewed_day:
        return [_numbered_by_day(entries, entry_count)]
    skewed = number_lots(receipts.filter(is_skewed_day)).unionByName(
        versions.filter(is_skewed_day), allowMissingColumns=True
    )
    unskewed = _numbered_by_day(entries.filter(f"NOT {is_skewed_day}"), entry_count)
    return [
        unskewed,
        *_repartition_by_lot(
            skewed.drop("row_id"), unnumbered=entries.filter(is_skewed_day)
        ),
    ]


def _repartition_by_lot(entries: DataFrame, unnumbered: DataFrame) -> list[DataFrame]:
    """Repartition the entries of skewed days by lot key, scaling the partition count with the row count.

    Lots with too many versions for one task are returned unshuffled in a second DataFrame, for map-side aggregation.
    """
    # Each receipt is a separate lot, so a hash can substitute for its lot_order during skew detection.
    lots = unnumbered.withColumn(
        "lot_order", F.expr("IF(in_book, hash(row_id), lot_order)")
    )
    is_skewed_lot, entry_count = detect_skewed_groups(
        lots, LOT_KEY, ["in_book", "row_id"]
    )
    if not is_skewed_lot:
        return [share_out(entries, LOT_KEY, entry_count)]
    return [
        share_out(entries.filter(f"NOT {is_skewed_lot}"), LOT_KEY, entry_count),
        entries.filter(is_skewed_lot),
    ]


def _numbered_by_day(entries: DataFrame, entry_count: int) -> DataFrame:
    row_number = (
        "row_number() OVER (PARTITION BY ledger_id, date_id, batch_id ORDER BY row_id)"
    )
    return share_out(entries, _DAY_KEY, entry_count).withColumn(
        "lot_order", F.expr(f"IF(in_book, {row_number}, lot_order)")
    )


def _differing_lots(entries: DataFrame) -> DataFrame:
    """Return the lots that differ between the book and the history, with ``in_book`` and ``stored`` flags."""
    max_aggs = [
        F.expr(f"max({name}) AS {name}")
        for name in ("in_book", "stored", *LOT_VALUE_COLUMNS)
    ]
    unmatched_values = [
        f"IF(stored, NULL, {name}) AS {name}" for name in LOT_VALUE_COLUMNS
    ]
    return (
        entries.selectExpr("*", "NOT in_book AS stored")
        .groupBy(*LOT_KEY, *_COMPARED_COLUMNS)
        .agg(*max_aggs)
        .selectExpr(*LOT_KEY, "in_book", "stored", *unmatched_values)
        .groupBy(*LOT_KEY)
        .agg(F.expr("max(in_book AND stored) AS unchanged"), *max_aggs)
        .filter("NOT unchanged")
    )


def _mark_stored(
    entries: DataFrame, is_stored: str = _MATCHES_VERSION_EXPR
) -> DataFrame:
    """Flag entries that match a version of their lot as ``stored``. ``content`` is null for version rows."""
    return entries.selectExpr(
        *LOT_KEY,
        "batch_id",
        "next_batch_id",
        "book_no",
        *LOT_VALUE_COLUMNS,
        f"IF(in_book, struct({', '.join(_COMPARED_COLUMNS)}), NULL) AS content",
        f"{is_stored} AS stored",
    )


def _derive_version_changes(entries: DataFrame) -> DataFrame:
    """Derive inserts and closes from runs of consecutive books in which a lot is unchanged (gaps and islands)."""
    window = f"OVER (PARTITION BY {', '.join(LOT_KEY)} ORDER BY book_no)"
    # Stored versions stay open as a single run (`held`) while every book so far matches one of them.
    in_stored_run = f"count_if(stored AND book_no > 0) {window} = book_no"
    lag_lead_exprs = [
        f"{window_func}(struct(book_no, stored, content)) {window} AS {name}"
        for window_func, name in (("lag", "earlier"), ("lead", "later"))
    ]
    continues_to_next = "later.book_no <= book_no + 1 AND IF(held, later.stored, later.content <=> content)"
    continues_from_previous = (
        "earlier.book_no >= book_no - 1 AND (held OR earlier.content <=> content)"
    )
    return (
        entries.selectExpr("*", f"{in_stored_run} AS held", *lag_lead_exprs)
        .selectExpr(
            "*",
            f"({continues_from_previous}) IS NOT TRUE AS opens",
            f"({continues_to_next}) IS NOT TRUE AS closes",
        )
        # Keep a stored run's last row only if it ends before the latest book; keep other runs' first and last rows.
        .filter("IF(held, closes AND next_batch_id IS NOT NULL, opens OR closes)")
        .selectExpr(
            "*", f"IF(closes, next_batch_id, lead(next_batch_id) {window}) AS ended_by"
        )
        .filter("held OR opens")
        .selectExpr(
            "IF(held, 'close', 'insert') AS action",
            *LOT_KEY,
            "IF(held, ended_by, batch_id) AS batch_id",
            "IF(held, NULL, ended_by) AS end_batch_id",
            *LOT_VALUE_COLUMNS,
        )
    )
