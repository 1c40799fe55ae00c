"""Versioned lot history, stored as a type 2 slowly changing dimension (SCD2).

A version is valid from ``batch_id`` (inclusive) to ``end_batch_id`` (exclusive), which is null while it is current.
A merge has two stages. First :mod:`.changes` compares books with the history to produce a change set. Then
:func:`close_versions` and :func:`build_new_versions` convert it into the rows to write.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fxledger.functions.literals import literal
from fxledger.operators.combine import lookup, with_runtime_stats
from fxledger.operators.ordering import assign_ids
from fxledger.schemas import LOT_KEY, LOT_VALUE_COLUMNS
from fxledger.storage.files import is_broadcastable

IS_INSERT = "startswith(action, 'insert')"
IS_CLOSURE = "startswith(action, 'close')"


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the versions that have not been closed."""
    return history.filter("end_batch_id IS NULL")


def get_exchanged_lots(history: DataFrame) -> DataFrame:
    """Return the current versions whose USD amount was fully or partially exchanged."""
    return get_current_versions(history).filter("exchange_value IS NOT NULL")


def max_version_id(history: DataFrame) -> Column:
    """Return a scalar subquery for the maximum ``version_id``, or 0 if the history is empty."""
    return history.selectExpr("coalesce(max(version_id), 0L)").scalar()


def find_versions_to_close(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the current versions that a change set closes, with the ``action`` and ``closing_batch_id``."""
    closures = with_runtime_stats(
        changes.filter(IS_CLOSURE).selectExpr(
            *LOT_KEY, "action", "batch_id AS closing_batch_id"
        )
    )
    return lookup(get_current_versions(history), closures, LOT_KEY)


def build_new_versions(
    changes: DataFrame, after: Column | int, now: datetime
) -> DataFrame:
    """Build the history rows that a change set inserts, with consecutive ids starting at ``after + 1``."""
    inserts = changes.filter(IS_INSERT)
    order_by = [*LOT_KEY, "batch_id"]
    if is_broadcastable(inserts):
        # For small inputs, a single-partition window is faster than sampling and range partitioning.
        row_number = expr(f"bigint(row_number() OVER (ORDER BY {', '.join(order_by)}))")
        numbered = inserts.withColumn("version_id", row_number + after)
    else:
        numbered = assign_ids(inserts, order_by, "version_id", after)
    return numbered.selectExpr(
        "version_id",
        *LOT_KEY,
        "batch_id",
        "end_batch_id",
        *LOT_VALUE_COLUMNS,
        f"{literal(now)} AS created_at",
        f"IF(end_batch_id IS NULL, NULL, {literal(now)}) AS changed_at",
    )


def close_versions(history: DataFrame, changes: DataFrame, now: datetime) -> DataFrame:
    """Return all versions, setting ``end_batch_id``, ``changed_at`` and ``just_closed`` on those being closed."""
    closures = with_runtime_stats(
        changes.filter(IS_CLOSURE).selectExpr(*LOT_KEY, "batch_id AS closing_batch_id")
    )
    should_close = "(end_batch_id IS NULL AND closing_batch_id IS NOT NULL)"
    updates = {"end_batch_id": "closing_batch_id", "changed_at": literal(now)}
    update_exprs = {
        name: f"IF({should_close}, {value}, {name}) AS {name}"
        for name, value in updates.items()
    }
    columns = [update_exprs.get(name, name) for name in history.columns]
    return lookup(history, closures, LOT_KEY, "left").selectExpr(
        *columns, f"{should_close} AS just_closed"
    )


def roll_back(history: DataFrame, batch_id: int | None) -> DataFrame:
    """Return the history as of ``batch_id``, or no rows if it is None. ``reopened`` flags reverted closures."""
    return (
        history.filter(f"batch_id <= {literal(batch_id)}")
        .selectExpr("*", f"(end_batch_id > {literal(batch_id)}) IS TRUE AS reopened")
        .withColumns(
            {
                name: expr(f"IF(reopened, NULL, {name})")
                for name in ("end_batch_id", "changed_at")
            }
        )
    )
