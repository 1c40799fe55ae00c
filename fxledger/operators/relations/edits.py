"""Change plans for related tables.

A plan describes the actions to apply to rows matching given keys. It can be reported on as a dry run, and
applied to only the tables and buckets that contain those keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.concurrency import run_concurrently
from fxledger.operators.combine import lookup, union_all
from fxledger.operators.relations.model import RelatedTables
from fxledger.storage.warehouse import Transaction, Warehouse

REPORT_TABLE = "change_report"

_MUTATING_ACTIONS = ("deleted", "nulled", "moved")


@dataclass(frozen=True)
class Edit:
    """An action on the rows whose ``column`` matches an ``old_key`` in ``keys``. Moves set it to ``new_key``."""

    action: Literal["deleted", "nulled", "moved", "skipped", "dangling"]
    column: str
    keys: DataFrame


def filter_mutating_edits(edits: Sequence[Edit]) -> list[Edit]:
    """Return the edits that modify data, excluding report-only ones."""
    return [edit for edit in edits if edit.action in _MUTATING_ACTIONS]


def _apply_edits(
    rows: DataFrame, edits: Sequence[Edit]
) -> tuple[DataFrame, dict[str, str]]:
    """Return all rows with their updated values, and a SQL predicate per action that matches its rows."""
    dtypes, predicates = dict(rows.dtypes), {}
    for index, edit in enumerate(edits):
        is_match = f"_hit{index} IS NOT NULL"
        predicates[edit.action] = (
            f"{predicates[edit.action]} OR {is_match}"
            if edit.action in predicates
            else is_match
        )
        match_value = "new_key" if edit.action == "moved" else "true"
        keys = edit.keys.selectExpr(
            f"old_key AS {edit.column}", f"{match_value} AS _hit{index}"
        )
        rows = lookup(rows, keys, [edit.column], "left")
        if edit.action in ("moved", "nulled"):
            new_value = (
                f"CAST(_hit{index} AS {dtypes[edit.column]})"
                if edit.action == "moved"
                else "NULL"
            )
            rows = rows.withColumn(
                edit.column, F.expr(f"IF({is_match}, {new_value}, {edit.column})")
            )
    return rows, predicates


def edited(rows: DataFrame, edits: Sequence[Edit]) -> DataFrame:
    """Apply the edits in order, each to the result of the previous one, and return the remaining rows."""
    flagged, predicates = _apply_edits(rows, filter_mutating_edits(edits))
    return flagged.filter(f"NOT ({predicates.get('deleted', 'false')})").selectExpr(
        *[f"`{name}`" for name in rows.columns]
    )


def find_affected_keys(
    rows: DataFrame, edits: Sequence[Edit], key: str = "NULL"
) -> DataFrame:
    """Return the ``row_key`` of each affected row, once per ``action``. Deleted rows are reported only as deleted."""
    flagged, predicates = _apply_edits(
        rows.selectExpr("*", f"bigint({key}) AS _row_key"), edits
    )
    other_actions = ", ".join(
        f"IF({expr}, '{action}', NULL)"
        for action, expr in predicates.items()
        if action != "deleted"
    )
    action_expr = f"explode(IF({predicates.get('deleted', 'false')}, array('deleted'), array({other_actions}))) AS action"
    return (
        flagged.filter(" OR ".join(predicates.values()))
        .selectExpr(action_expr, "_row_key AS row_key")
        .dropna(subset="action")
    )


def count_affected_rows(
    related: RelatedTables, edits: Mapping[str, Sequence[Edit]]
) -> DataFrame:
    """Return the ``row_count`` of affected rows by ``table_name``, ``action`` and ``row_key``."""
    affected = union_all(
        find_affected_keys(
            related.tables[name], table_edits, related.key(name)
        ).selectExpr(f"'{name}' AS table_name", "*")
        for name, table_edits in edits.items()
    )
    return affected.groupBy(*affected.columns).agg(F.expr("count(*) AS row_count"))


def write_edits(transaction: Transaction, table: str, edits: Sequence[Edit]) -> None:
    """Apply edits to a stored table. Its key columns are scanned first, and the write is skipped if no row matches."""
    edits = filter_mutating_edits(edits)
    if not edits:
        return
    keys = None
    if len({edit.column for edit in edits}) == 1:
        key_exprs = {"moved": "explode(array(old_key, new_key))"}
        keys = union_all(
            edit.keys.selectExpr(
                f"{key_exprs.get(edit.action, 'old_key')} AS {edit.column}"
            )
            for edit in edits
        )
    stored_df = (
        transaction.read(table)
        if keys is None
        else transaction.read_around(table, keys)
    )
    if not find_affected_keys(stored_df, edits).isEmpty():
        transaction.rewrite(table, partial(edited, edits=edits), keys)


@dataclass(frozen=True)
class ChangePlan:
    """The pending edits for each table, with a dry-run report of their effect.

    ``moves`` holds the ``old_key`` and ``new_key`` of each move whose new key exists. ``refused`` holds the
    rejected merges.
    """

    related: RelatedTables
    edits: Mapping[str, Sequence[Edit]]
    report: DataFrame
    moves: DataFrame | None = None
    refused: DataFrame | None = None

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The updated contents of each table that has mutating edits."""
        return {
            name: edited(self.related.tables[name], edits)
            for name, edits in self.edits.items()
            if filter_mutating_edits(edits)
        }

    def write(self, transaction: Transaction) -> None:
        """Write the report and every table with changed rows."""
        writes = [
            partial(write_edits, transaction, name, edits)
            for name, edits in self.edits.items()
        ]
        writes.append(partial(transaction.replace, REPORT_TABLE, self.report))
        if self.refused is not None:
            writes.append(
                partial(transaction.replace, f"{REPORT_TABLE}_refused", self.refused)
            )
        run_concurrently(transaction.spark, *writes)

    def apply(self, warehouse: Warehouse) -> DataFrame:
        """Atomically commit all changed tables and the report, then return the stored report.

        Related tables that are missing from the warehouse are written first.
        """
        with warehouse.transaction() as transaction:
            missing_tables = {
                name: df
                for name, df in self.related.tables.items()
                if not transaction.has(name)
            }
            transaction.replace_all(missing_tables)
            self.write(transaction)
        return transaction.read(REPORT_TABLE)
