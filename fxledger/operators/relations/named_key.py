"""Maintenance operations on a single row, identified by its table and key."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql.functions import col, expr, lit

from fxledger.operators.relations.deletes import plan_cascade_delete
from fxledger.operators.relations.edits import ChangePlan, count_affected_rows
from fxledger.operators.relations.impact import dependent_rows
from fxledger.operators.relations.model import RelatedTables
from fxledger.operators.relations.moves import plan_merge, plan_repoint
from fxledger.storage.warehouse import create_local_df

OPERATIONS = ("report", "delete", "repoint", "merge")


@dataclass(frozen=True)
class KeyOperation:
    """One of the ``OPERATIONS``, applied to the row of ``table`` whose key is ``old_key``.

    Rows in ``no_moves`` tables keep the old key. Rows in ``no_deletes`` tables are orphaned instead of deleted,
    and deletes do not cascade through them. ``on_conflict`` is passed to :func:`.moves.plan_merge`.
    """

    operation: str
    table: str
    old_key: int
    new_key: int | None = None
    no_moves: Collection[str] = ()
    no_deletes: Collection[str] = ()
    on_conflict: Literal["delete", "error"] = "delete"

    def __post_init__(self) -> None:
        if self.operation not in OPERATIONS:
            raise ValueError(
                f"unknown operation {self.operation!r}; choose from {', '.join(OPERATIONS)}"
            )
        if self.operation in ("repoint", "merge") and self.new_key is None:
            raise ValueError(f"to {self.operation}, give the new key")

    def plan(self, related: RelatedTables) -> ChangePlan:
        """Build the change plan, whose report counts rows by ``table_name``, ``action`` and ``row_key``."""
        if unknown_tables := {self.table, *self.no_moves, *self.no_deletes} - set(
            related.tables
        ):
            raise ValueError(
                f"no reference names the tables {', '.join(sorted(unknown_tables))}"
            )
        spark = related.tables[self.table].sparkSession
        keys = create_local_df(spark, "key BIGINT", [{"key": self.old_key}])
        if self.operation == "report":
            dependents = dependent_rows(related, self.table, keys)
            rows = dependents.selectExpr(
                "table_name", "'dependent' AS action", "row_key"
            )
            return ChangePlan(
                related,
                {},
                rows.groupBy(*rows.columns).agg(expr("count(*) AS row_count")),
            )
        if self.operation == "delete":
            return plan_cascade_delete(related, self.table, keys, self.no_deletes)

        mapping = keys.select(
            col("key").alias("old_key"), lit(self.new_key).alias("new_key")
        )
        if self.operation == "repoint":
            change_plan = plan_repoint(related, self.table, mapping, self.no_moves)
        else:
            change_plan = plan_merge(
                related,
                self.table,
                mapping,
                self.no_moves,
                self.no_deletes,
                self.on_conflict,
            )
        return replace(
            change_plan, report=count_affected_rows(related, change_plan.edits)
        )
