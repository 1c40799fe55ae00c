"""Repoint child rows from one parent to another, and merge parent rows.

A mapping has one row per ``old_key``, with the ``new_key`` that replaces it. Moves are validated per
reference: either all rows that point at the old key through that reference move, or none do.
"""

from collections.abc import Callable, Collection, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.operators.combine import lookup, with_runtime_stats, union_all
from fxledger.operators.relations.deletes import build_cascade_edits
from fxledger.operators.relations.edits import ChangePlan, Edit, edited
from fxledger.operators.relations.impact import count_dependents
from fxledger.operators.relations.model import Reference, RelatedTables
from fxledger.storage.scratch import materialize

MOVE_COLUMNS = ["old_key", "new_key"]

# Takes the output of ``_project_unique_keys`` and the moves; returns the moves that would violate the unique key.
CollisionCheck = Callable[[DataFrame, DataFrame], DataFrame]


def _project_unique_keys(
    related: RelatedTables, reference: Reference
) -> list[DataFrame]:
    """Split each unique key containing the foreign key into ``holder`` (its value) and ``claim`` (the other columns)."""
    return [
        related.tables[reference.table].selectExpr(
            f"{related.key(reference.table)} AS row_key",
            f"bigint({reference.column}) AS holder",
            f"struct({', '.join(name for name in columns if name != reference.column) or 0}) AS claim",
        )
        for columns in related.unique_keys.get(reference.table, ())
        if reference.column in columns
    ]


def collide_together(claims: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the moves that would violate a unique key when all moves are applied together.

    A move collides if its old key shares a ``claim`` value with the new key, or with another key moving to it.
    """
    parent_keys = moves.selectExpr(
        "explode(array(old_key, new_key)) AS holder", "new_key"
    ).distinct()
    key_values = materialize(
        lookup(claims, with_runtime_stats(parent_keys), ["holder"])
        .drop("row_key")
        .distinct()
    )
    duplicates = key_values.groupBy("new_key", "claim").count().filter("count > 1")
    collisions = lookup(
        key_values, with_runtime_stats(duplicates), ["new_key", "claim"], "left_semi"
    ).filter("holder <> new_key")
    return collisions.selectExpr("holder AS old_key", "new_key")


def collide_alone(claims: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the moves that would violate a unique key when each is applied in isolation.

    A move collides if its old and new keys share a ``claim`` value. A key may appear in any number of moves.
    The smaller side of each move probes the larger, so a large parent's rows are never replicated per move.
    """
    parent_keys = moves.selectExpr(
        "explode(array(old_key, new_key)) AS holder"
    ).distinct()
    key_values = materialize(
        lookup(claims, with_runtime_stats(parent_keys), ["holder"], "left_semi")
        .drop("row_key")
        .distinct()
    )
    counts = with_runtime_stats(key_values.groupBy("holder").count())
    for side in ("old", "new"):
        moves = lookup(
            moves, counts.toDF(f"{side}_key", f"{side}_size"), [f"{side}_key"]
        )
    probes = moves.selectExpr(
        *MOVE_COLUMNS,
        "IF(old_size <= new_size, old_key, new_key) AS holder",
        "IF(old_size <= new_size, new_key, old_key) AS rival",
    )
    other_values = key_values.withColumnRenamed("holder", "rival")
    return lookup(
        lookup(key_values, with_runtime_stats(probes), ["holder"]),
        other_values,
        ["rival", "claim"],
        "left_semi",
    ).select(*MOVE_COLUMNS)


def validate_moves(
    related: RelatedTables,
    table: str,
    references: Sequence[Reference],
    moves: DataFrame,
    find_collisions: CollisionCheck,
) -> DataFrame:
    """Return the ``row_count`` and a ``blocked`` flag for each move and reference that has child rows.

    A move is blocked if the new key is missing from ``table``, or if it would violate a unique key.
    ``reference_no`` is the reference's index in ``references``.
    """
    if not references:
        raise ValueError(f"no reference to the table {table} can be moved")
    child_counts = union_all(
        related.tables[ref.table]
        .groupBy(expr(f"bigint({ref.column}) AS old_key"))
        .count()
        .selectExpr(
            f"{index} AS reference_no",
            f"'{ref.table}' AS table_name",
            "old_key",
            "count AS row_count",
        )
        for index, ref in enumerate(references)
    )
    existing_keys = related.key_values(table, "new_key").selectExpr(
        "*", "true AS known"
    )
    validated_moves = lookup(
        lookup(moves, existing_keys, ["new_key"], "left"),
        child_counts,
        ["old_key"],
        count_in=moves,
    )
    collisions = [
        find_collisions(key_values, moves).selectExpr(
            *MOVE_COLUMNS, f"{index} AS reference_no", "true AS collides"
        )
        for index, ref in enumerate(references)
        for key_values in _project_unique_keys(related, ref)
    ]
    is_blocked = "known IS NULL"
    if collisions:
        validated_moves = validated_moves.join(
            union_all(collisions).distinct(), [*MOVE_COLUMNS, "reference_no"], "left"
        )
        is_blocked += " OR collides IS NOT NULL"
    return materialize(
        validated_moves.selectExpr(
            *MOVE_COLUMNS,
            "reference_no",
            "table_name",
            "row_count",
            f"{is_blocked} AS blocked",
        )
    )


def _normalize_moves(mapping: DataFrame) -> DataFrame:
    new_key_expr = "IF(min(new_key) = max(new_key), bigint(max(new_key)), raise_error('an old key has several new keys'))"
    grouped = mapping.filter("old_key <> new_key").groupBy(
        expr("bigint(old_key) AS old_key")
    )
    return materialize(grouped.agg(expr(f"{new_key_expr} AS new_key")))


def _build_move_edits(
    references: Sequence[Reference], validated_moves: DataFrame, *actions: str
) -> dict[str, list[Edit]]:
    """Build each table's skip and move edits. Skips must come first, or they would also match rows that just moved."""
    edits: dict[str, list[Edit]] = {}
    for index, ref in enumerate(references):
        for action in actions:
            keys = validated_moves.filter(
                f"reference_no = {index} AND blocked = {action == 'skipped'}"
            )
            edits.setdefault(ref.table, []).append(Edit(action, ref.column, keys))
    return edits


def _summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy(*MOVE_COLUMNS, "table_name", "action").agg(
        expr("sum(row_count) AS row_count")
    )


def plan_repoint(
    related: RelatedTables,
    table: str,
    mapping: DataFrame,
    excluded: Collection[str] = (),
) -> ChangePlan:
    """Plan repointing the direct children of the old keys to the new keys, keeping the old parent rows.

    Children in ``excluded`` tables are not moved. All moves are validated against the original tables and
    applied at once, so a row moves at most one hop. The report counts rows per move, ``table_name`` and
    ``action`` (moved or skipped).
    """
    references = [
        ref for ref in related.pointing_at(table) if ref.table not in excluded
    ]
    moves = _normalize_moves(mapping)
    validated_moves = validate_moves(
        related, table, references, moves, collide_together
    )
    report = _summarize_outcomes(
        validated_moves.selectExpr("*", "IF(blocked, 'skipped', 'moved') AS action")
    )
    moves_to_existing_keys = moves.join(
        related.key_values(table, "new_key"), "new_key", "left_semi"
    )
    return ChangePlan(
        related,
        _build_move_edits(references, validated_moves, "skipped", "moved"),
        report,
        moves_to_existing_keys,
    )


def plan_merge(
    related: RelatedTables,
    table: str,
    mapping: DataFrame,
    excluded: Collection[str] = (),
    protected: Collection[str] = (),
    on_conflict: Literal["delete", "error"] = "delete",
) -> ChangePlan:
    """Plan repointing the children of the old keys to the new keys, then cascade-deleting the old rows.

    Children in ``excluded`` tables are not moved, and those in ``protected`` tables are not deleted. With
    ``on_conflict="error"`` a blocked move raises instead of having its rows deleted. A merge is rejected if
    its new key is missing or is itself being merged into another key. The report counts rows per merge,
    ``table_name`` and ``action`` (moved or deleted).
    """
    if on_conflict not in ("delete", "error"):
        raise ValueError(f"unknown conflict rule {on_conflict!r}")
    validated_merges = _validate_merges(related, table, _normalize_moves(mapping))
    merges = validated_merges.filter("reason IS NULL").select(*MOVE_COLUMNS)
    old_keys = merges.selectExpr("old_key AS key", "new_key")

    delete_edit = Edit("deleted", related.key(table), merges)
    after_delete = related.shielding(protected).with_tables(
        {table: edited(related.tables[table], [delete_edit])}
    )
    references = [
        ref for ref in after_delete.pointing_at(table) if ref.table not in excluded
    ]
    validated_moves = validate_moves(
        after_delete, table, references, merges, collide_together
    )
    if on_conflict == "error" and (
        conflict := validated_moves.filter("blocked").first()
    ):
        raise ValueError(
            f"merging {conflict.old_key} into {conflict.new_key} breaks a unique key of {conflict.table_name}"
        )

    edits = _build_move_edits(references, validated_moves, "moved")
    edits[table] = [delete_edit, *edits.get(table, [])]
    outcomes = [
        validated_moves.filter("NOT blocked").selectExpr(
            *MOVE_COLUMNS, "table_name", "'moved' AS action", "row_count"
        ),
        merges.join(
            related.key_values(table, "old_key"), "old_key", "left_semi"
        ).selectExpr(
            *MOVE_COLUMNS,
            f"'{table}' AS table_name",
            "'deleted' AS action",
            "1L AS row_count",
        ),
    ]
    remaining = _filter_remaining_references(after_delete, table, references)
    if remaining.references:
        edited_tables = {ref.table for ref in remaining.references} & set(edits)
        remaining = remaining.with_tables(
            {name: edited(related.tables[name], edits[name]) for name in edited_tables}
        )
        for name, cascade_edits in build_cascade_edits(
            remaining, table, old_keys
        ).items():
            edits[name] = [*edits.get(name, []), *cascade_edits]
    if remaining.cascading().pointing_at(table):
        deleted_counts = count_dependents(
            remaining.cascading(), table, old_keys
        ).withColumnRenamed("target_id", "old_key")
        outcomes.append(
            deleted_counts.selectExpr(
                *MOVE_COLUMNS, "table_name", "'deleted' AS action", "row_count"
            )
        )
    return ChangePlan(
        related,
        edits,
        _summarize_outcomes(union_all(outcomes)),
        merges,
        validated_merges.filter("reason IS NOT NULL"),
    )


def _validate_merges(
    related: RelatedTables, table: str, candidates: DataFrame
) -> DataFrame:
    reason_expr = "CASE WHEN known IS NULL THEN 'new_key_missing' WHEN leaving IS NOT NULL THEN 'new_key_merged' END"
    existing_keys = related.key_values(table, "new_key").selectExpr(
        "*", "true AS known"
    )
    merged_keys = candidates.selectExpr("old_key AS new_key", "true AS leaving")
    flagged = lookup(
        lookup(candidates, existing_keys, ["new_key"], "left"),
        merged_keys,
        ["new_key"],
        "left",
        count_in=candidates,
    )
    return materialize(flagged.selectExpr(*MOVE_COLUMNS, f"{reason_expr} AS reason"))


def _filter_remaining_references(
    related: RelatedTables, table: str, moved_refs: Sequence[Reference]
) -> RelatedTables:
    """Return a copy with only the references that can still reach an old key after the moves."""
    remaining_refs = [
        ref
        for ref in related.pointing_at(table)
        if ref not in moved_refs or _project_unique_keys(related, ref)
    ]
    dependent_tables = related.below(*[ref.table for ref in remaining_refs])
    return related.with_references(
        ref
        for ref in related.references
        if ref in remaining_refs or ref.parent in dependent_tables
    )
