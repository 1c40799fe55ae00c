"""Cascading and bulk deletes across related tables."""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from fxledger.operators.relations.edits import ChangePlan, Edit, count_affected_rows
from fxledger.operators.relations.impact import Reachability
from fxledger.operators.relations.model import Reference, RelatedTables
from fxledger.storage.files import small_splits

_ON_DELETE_ACTIONS = {"cascade": "deleted", "set_null": "nulled", "keep": "dangling"}


def plan_cascade_delete(
    related: RelatedTables, table: str, keys: DataFrame, shielded: Collection[str] = ()
) -> ChangePlan:
    """Plan a delete of the ``table`` rows listed in the ``key`` column, applying each reference's ON DELETE rule.

    Referencing rows are handled even if the key is missing from ``table``. Tables in ``shielded`` are never
    modified. The report counts rows by ``table_name``, ``action`` (deleted, nulled or dangling) and ``row_key``.
    """
    with small_splits(keys.sparkSession):
        edits = build_cascade_edits(related.shielding(shielded), table, keys)
        return ChangePlan(related, edits, count_affected_rows(related, edits))


def build_cascade_edits(
    related: RelatedTables, table: str, keys: DataFrame
) -> dict[str, list[Edit]]:
    """Build the edits for each table that deleting the keys can affect."""
    target_keys = keys.filter("key IS NOT NULL").selectExpr("key AS node").distinct()
    parent_tables = {ref.parent for ref in related.references}
    deleted_keys = Reachability(
        related.cascading(), table, target_keys, pointed_at=parent_tables
    ).keys
    return {
        name: edits
        for name in related.tables
        if (edits := _build_on_delete_edits(related, name, deleted_keys))
    }


def _build_on_delete_edits(
    related: RelatedTables, table: str, deleted_keys: Mapping[str, DataFrame]
) -> list[Edit]:
    references = [
        ref
        for ref in related.references
        if ref.table == table and ref.parent in deleted_keys
    ]
    if table in deleted_keys:
        # The table's deleted keys are already known, so one delete by key covers all its cascading references.
        non_cascading = [ref for ref in references if ref.on_delete != "cascade"]
        references = [Reference(table, related.key(table), table), *non_cascading]
    return [
        Edit(
            _ON_DELETE_ACTIONS[ref.on_delete],
            ref.column,
            deleted_keys[ref.parent].selectExpr("node AS old_key"),
        )
        for ref in references
    ]


def plan_bulk_delete(
    related: RelatedTables, table: str, keys: DataFrame, shielded: Collection[str] = ()
) -> ChangePlan:
    """Plan a delete of the keys and their direct children only.

    Self-referencing foreign keys are set to null instead of cascading. Deeper descendants are kept and reported
    as dangling.
    """

    def limit_cascade(ref: Reference) -> Reference:
        if ref.parent != table:
            return replace(ref, on_delete="keep")
        return replace(ref, on_delete="set_null") if ref.table == table else ref

    return plan_cascade_delete(
        related.with_references(map(limit_cascade, related.references)),
        table,
        keys,
        shielded,
    )
