"""Propagate ledger changes to the tables derived by loads, streams and reports."""

from functools import partial

from pyspark.sql import DataFrame

from fxledger.concurrency import run_concurrently
from fxledger.operators.relations.edits import (
    REPORT_TABLE,
    ChangePlan,
    Edit,
    write_edits,
)
from fxledger.plans.history.store import (
    HISTORY_TABLE,
    LATE_BOOKS_TABLE,
    MERGED_BOOKS_TABLE,
)
from fxledger.plans.intake.landing import (
    SHEET_QUARANTINE_TABLE,
    WORKBOOK_QUARANTINE_TABLE,
)
from fxledger.plans.loads.facts import FACTS_TABLE, refresh_facts
from fxledger.plans.loads.steps import LANDED_BOOKS_TABLE
from fxledger.storage.files import small_splits
from fxledger.storage.warehouse import Warehouse
from fxledger.streaming.books import HELD_RECEIPTS_TABLE, PRICED_RECEIPTS_TABLE

# Tables at receipt or file grain, whose rows stay valid when reassigned to another ledger. All others hold whole
# books or totals, which cannot be combined with the target ledger's; their jobs rebuild them.
_MOVABLE_TABLES = (
    PRICED_RECEIPTS_TABLE,
    HELD_RECEIPTS_TABLE,
    LATE_BOOKS_TABLE,
    WORKBOOK_QUARANTINE_TABLE,
    SHEET_QUARANTINE_TABLE,
)


def publish(plan: ChangePlan, warehouse: Warehouse) -> DataFrame:
    """Apply a change plan in a single commit, and return its stored report.

    If ledgers are deleted or their rows reassigned, the change propagates to every stored table with a ``ledger_id``
    and the facts are rebuilt, so that no report shows the old ledgers and no later transform restores them.
    """
    with small_splits(warehouse.spark), warehouse.transaction() as transaction:
        previous_history = transaction.tables.get(HISTORY_TABLE)
        plan.write(transaction)
        write_tasks = [
            partial(write_edits, transaction, name, _derive_edits(plan, name))
            for name, table in transaction.tables.items()
            if "ledger_id" in table.columns
            and name not in (*plan.related.tables, FACTS_TABLE)
        ]
        if transaction.tables.get(HISTORY_TABLE) != previous_history:
            write_tasks.append(partial(refresh_facts, transaction))
        run_concurrently(warehouse.spark, *write_tasks)
    return transaction.read(REPORT_TABLE)


def _derive_edits(plan: ChangePlan, table: str) -> list[Edit]:
    def get_edit_keys(source_table: str, action: str) -> list[DataFrame]:
        return [
            edit.keys
            for edit in plan.edits.get(source_table, [])
            if edit.action == action
        ]

    history_moves, moved_keys, deleted_keys = (
        get_edit_keys(HISTORY_TABLE, "moved"),
        [],
        get_edit_keys("ledgers", "deleted"),
    )
    if table == MERGED_BOOKS_TABLE:
        moved_keys = history_moves
    elif table in _MOVABLE_TABLES:
        moved_keys = [plan.moves] if history_moves else []
    else:
        deleted_keys += history_moves
    if table == LANDED_BOOKS_TABLE:
        # Also delete the target ledger's landed book: it lacks the reassigned lots, so the next merge would close them.
        deleted_keys += [
            mapping.selectExpr("new_key AS old_key").distinct()
            for mapping in history_moves
        ]
    return [
        Edit(action, "ledger_id", keys)
        for action, key_dfs in (("moved", moved_keys), ("deleted", deleted_keys))
        for keys in key_dfs
    ]
