"""Dry-run a batch of maintenance requests, listing the steps each would take if run in isolation."""

from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.operators.combine import lookup, with_runtime_stats, union_all
from fxledger.operators.relations.impact import count_dependents
from fxledger.operators.relations.model import RelatedTables
from fxledger.operators.relations.moves import (
    MOVE_COLUMNS,
    collide_alone,
    validate_moves,
)
from fxledger.storage.scratch import materialize


class Operation(IntEnum):
    """Operation code of a maintenance request. Any other value requests a report."""

    DELETE = 1
    REPOINT = 2
    MERGE = 3


def build_preview_steps(
    related: RelatedTables, table: str, requests: DataFrame
) -> DataFrame:
    """Number each request's steps in execution order: moves and skips, then deletes from the deepest level up.

    ``requests`` has the columns ``request_id``, ``operation``, ``old_key`` and ``new_key``. Duplicate
    requests are computed only once.
    """
    references = related.pointing_at(table)
    move_requests = requests.filter(
        f"operation IN ({Operation.REPOINT}, {Operation.MERGE}) AND old_key <> new_key"
    )
    validated_moves = validate_moves(
        related,
        table,
        references,
        move_requests.select(*MOVE_COLUMNS).distinct(),
        collide_alone,
    )
    move_steps = lookup(move_requests, validated_moves, MOVE_COLUMNS).selectExpr(
        "request_id",
        "IF(blocked, 'skip', 'move') AS action",
        "1 AS level",
        "table_name",
        "row_count",
    )

    # Collect the indexes of the moved references, since a request's delete only cascades from the unmoved ones.
    moved_refs = (
        validated_moves.filter("NOT blocked")
        .groupBy(*MOVE_COLUMNS)
        .agg(expr("array_join(sort_array(collect_set(reference_no)), ',') AS moved"))
    )
    merge_requests = lookup(
        move_requests.filter(f"operation = {Operation.MERGE}"),
        with_runtime_stats(moved_refs),
        MOVE_COLUMNS,
        "left",
    )
    delete_targets = materialize(
        requests.filter(f"operation = {Operation.DELETE}")
        .unionByName(merge_requests, allowMissingColumns=True)
        .selectExpr("request_id", "old_key AS key", "coalesce(moved, '') AS moved")
    )
    dependents = count_dependents(
        related.cascading(),
        table,
        delete_targets.drop("request_id"),
        follows=lambda ref: f"find_in_set('{references.index(ref)}', moved) = 0",
    )
    cascade_steps = lookup(
        delete_targets,
        with_runtime_stats(dependents.withColumnRenamed("target_id", "key")),
        ["key", "moved"],
    ).selectExpr("request_id", "'delete' AS action", "level", "table_name", "row_count")
    target_steps = lookup(
        delete_targets, related.key_values(table, "key"), ["key"], "left_semi"
    ).selectExpr(
        "request_id",
        "'delete' AS action",
        "0 AS level",
        f"'{table}' AS table_name",
        "1L AS row_count",
    )

    step_expr = "row_number() OVER (PARTITION BY request_id ORDER BY action = 'delete', level DESC, table_name, action)"
    return (
        union_all([move_steps, cascade_steps, target_steps])
        .groupBy("request_id", "action", "level", "table_name")
        .agg(expr("sum(row_count) AS row_count"))
        .selectExpr(
            "request_id",
            f"{step_expr} AS step",
            "action",
            "level",
            "table_name",
            "row_count",
        )
    )
