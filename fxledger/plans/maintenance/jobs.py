"""Maintenance jobs.

The warehouse at ``output_dir`` is modified only if ``apply`` is set; otherwise a job is a dry run that only reports.
Without ``output_dir``, a job runs the whole change, including writes, on a fresh copy of the data.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fxledger.functions.catalog import register_functions
from fxledger.functions.literals import literal
from fxledger.operators import ledger_trees
from fxledger.operators.combine import lookup
from fxledger.operators.relations import deletes, impact, moves
from fxledger.operators.relations.edits import ChangePlan
from fxledger.operators.relations.model import Reference, RelatedTables
from fxledger.operators.relations.named_key import KeyOperation
from fxledger.operators.relations.preview import Operation, build_preview_steps
from fxledger.operators.valuation import summarize_quarters
from fxledger.plans.calendar.store import get_stored_calendar
from fxledger.plans.history.store import BATCHES_TABLE
from fxledger.plans.loads import runs
from fxledger.plans.loads.facts import FACTS_TABLE, RATES_TABLE
from fxledger.plans.maintenance import derived, layouts, requests
from fxledger.plans.views import create_views
from fxledger.plans.workspace import open_guarded_copy
from fxledger.sources.tables import read_table, read_tables
from fxledger.storage.warehouse import Warehouse

_LEDGER_KEYS = {"old_key": "old_ledger_id", "new_key": "new_ledger_id"}


def _read_related_tables(
    spark: SparkSession, data_dir: str, references: Sequence[Reference]
) -> RelatedTables:
    return layouts.read_related_tables(partial(read_table, spark, data_dir), references)


def _open_for_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    apply: bool,
    references: Sequence[Reference],
) -> tuple[RelatedTables, Warehouse | None]:
    """Return the tables to change and the target warehouse, which is None for a dry run."""
    tables, target = open_guarded_copy(
        spark, data_dir, output_dir, apply, *layouts.get_table_names(references)
    )
    return layouts.read_related_tables(tables.read, references), target


def _publish_or_report(plan: ChangePlan, target: Warehouse | None) -> DataFrame:
    return derived.publish(plan, target) if target else plan.report


def dependency_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the rows that depend on each requested ledger, and summarize them by table and level.

    Run it before a delete to preview the affected rows. Level 1 rows reference the ledger directly, level 2 rows
    reference a level 1 row, and so on.
    """
    related = _read_related_tables(spark, data_dir, layouts.LEDGER_REFERENCES)
    keys = requests.get_report_keys(read_table(spark, data_dir, "move_requests"))
    with Warehouse(spark, output_dir).transaction() as transaction:
        transaction.replace(
            "dependent_rows", impact.dependent_rows(related, "ledgers", keys)
        )
    return (
        transaction.read("dependent_rows")
        .groupBy("target_id", "table_name", "level")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(row_key) AS min_key"),
            expr("max(row_key) AS max_key"),
        )
    )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    apply: bool = False,
) -> DataFrame:
    """Delete the requested ledgers and all dependent rows, and return the deleted rows.

    The delete cascades to child ledgers and nested log calls at any depth, so no dangling references remain.
    """
    related, target = _open_for_update(
        spark, data_dir, output_dir, apply, layouts.LEDGER_REFERENCES
    )
    keys = requests.get_delete_keys(read_table(spark, data_dir, "move_requests"))
    return _publish_or_report(
        deletes.plan_cascade_delete(related, "ledgers", keys), target
    ).drop("action")


def bulk_delete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    apply: bool = False,
) -> DataFrame:
    """Delete the listed ledgers and only their own rows; report the rows deleted, nulled and left dangling.

    Child ledgers are kept and their parent is set to null. Log calls nested under a deleted call are unchanged.
    """
    related, target = _open_for_update(
        spark, data_dir, output_dir, apply, layouts.LEDGER_REFERENCES
    )
    keys = requests.get_delete_keys(
        read_table(spark, data_dir, "move_requests"), with_lists=True
    )
    return _publish_or_report(
        deletes.plan_bulk_delete(related, "ledgers", keys), target
    )


def repoint_references(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    apply: bool = False,
) -> DataFrame:
    """Reassign rows from old ledgers to new ones, table by table, unless that would violate a constraint.

    A table is skipped if the new ledger doesn't exist or two lots would get the same key. The old ledgers are kept.
    Returns the rows moved and skipped per request and table.
    """
    related, target = _open_for_update(
        spark, data_dir, output_dir, apply, layouts.LEDGER_REFERENCES
    )
    mapping = requests.build_key_mapping(
        read_table(spark, data_dir, "move_requests"), Operation.REPOINT
    )
    return _publish_or_report(
        moves.plan_repoint(related, "ledgers", mapping), target
    ).withColumnsRenamed(_LEDGER_KEYS)


def merge_ledgers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    apply: bool = False,
) -> DataFrame:
    """Merge duplicate ledgers into their survivors; rows that cannot be moved are deleted with the old ledger.

    A merge is rejected if its survivor is missing or is itself merged into another ledger. A history whose keys
    conflict with the survivor's is deleted entirely. Returns the rows moved and deleted per merge and table.
    """
    related, target = _open_for_update(
        spark, data_dir, output_dir, apply, layouts.LEDGER_REFERENCES
    )
    mapping = requests.build_key_mapping(
        read_table(spark, data_dir, "move_requests"), Operation.MERGE
    )
    return _publish_or_report(
        moves.plan_merge(related, "ledgers", mapping), target
    ).withColumnsRenamed(_LEDGER_KEYS)


def merge_chained_ledgers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    apply: bool = False,
) -> DataFrame:
    """Merge each ledger directly into the final ledger of its request chain, instead of rejecting chained merges.

    Chains that contain a cycle or end in a missing ledger are skipped.
    """
    related, target = _open_for_update(
        spark, data_dir, output_dir, apply, layouts.LEDGER_REFERENCES
    )
    merge_edges = requests.build_key_mapping(
        read_table(spark, data_dir, "move_requests"), Operation.MERGE
    )
    mapping = ledger_trees.resolve_merge_survivors(
        merge_edges, related.tables["ledgers"]
    ).selectExpr("old_ledger_id AS old_key", "final_ledger_id AS new_key")
    return _publish_or_report(
        moves.plan_merge(related, "ledgers", mapping), target
    ).withColumnsRenamed(_LEDGER_KEYS)


def purge_loaded_ledgers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    apply: bool = False,
) -> DataFrame:
    """Run a load, purge the ledgers requested for deletion, and rerun the transform; summarize the facts per stage.

    The purge uses :func:`cascade_delete`, which also removes the landed books and facts, so the ``rerun`` stage has the
    same totals as ``purged``. A dry run against ``output_dir`` runs all stages on a copy of that warehouse.
    """
    table_names = (
        BATCHES_TABLE,
        RATES_TABLE,
        *layouts.get_table_names(layouts.LEDGER_REFERENCES),
    )
    tables, warehouse = open_guarded_copy(
        spark, data_dir, output_dir, apply, *table_names
    )
    warehouse = warehouse or Warehouse.copy_of(tables)

    def summarize_stage(stage: str) -> DataFrame:
        snapshot = warehouse.snapshot()
        summary = summarize_quarters(
            snapshot.read(FACTS_TABLE), get_stored_calendar(snapshot)
        )
        return summary.selectExpr(f"'{stage}' AS stage", "*")

    runs.run_load(
        warehouse,
        warehouse.read("income_book"),
        read_table(spark, data_dir, "rate_quotes"),
    )
    loaded_summary = summarize_stage("loaded")
    cascade_delete(spark, data_dir, warehouse.root, apply=True)
    purged_summary = summarize_stage("purged")
    runs.run_transform(warehouse)
    runs.rebuild_facts(warehouse)
    create_views(warehouse)
    return loaded_summary.union(purged_summary).union(summarize_stage("rerun"))


def maintain_named_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    apply: bool = False,
    key_operation: KeyOperation | None = None,
    references: Sequence[Reference] = (),
) -> DataFrame:
    """Report on, delete, repoint or merge one row of any table, and return all affected rows.

    ``references`` defaults to the known foreign keys that lead to the table. ``key_operation`` is required with
    ``apply``; it defaults to merging nation 19 into 24, with moves disabled for customers and deletes for events.
    """
    if apply and not key_operation:
        raise ValueError(
            "say what is to be done, as the command 'fxledger maintain' does"
        )
    key_operation = key_operation or KeyOperation(
        "merge", "nation", 19, 24, no_moves=["customer"], no_deletes=["events"]
    )
    references = references or layouts.find_references_to(key_operation.table)
    related, target = _open_for_update(spark, data_dir, output_dir, apply, references)
    return _publish_or_report(key_operation.plan(related), target)


def ordered_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each request's effect on the ledgers, the history and the log, step by step.

    Each request is evaluated in isolation: first its moves, then its deletes from the deepest level up.
    """
    references = [
        ref
        for ref in layouts.LEDGER_REFERENCES
        if ref.table in ("ledgers", "income_history", "run_log")
    ]
    pending_requests = read_table(spark, data_dir, "move_requests").selectExpr(
        "request_id",
        "operation",
        "old_ledger_id AS old_key",
        "new_ledger_id AS new_key",
    )
    return build_preview_steps(
        _read_related_tables(spark, data_dir, references), "ledgers", pending_requests
    )


def star_dependency_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of a sales schema that depend on each nation, by their shortest path to it.

    A line item references a nation through both its supplier and its order, and is counted once per nation.
    """
    related = _read_related_tables(spark, data_dir, layouts.NATION_REFERENCES)
    counts = impact.count_dependents(
        related, "nation", related.key_values("nation", "key")
    )
    return counts.withColumnRenamed("target_id", "nation_key")


def shielded_cascade_delete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    apply: bool = False,
    region: str = "ASIA",
) -> DataFrame:
    """Cascade-delete a region from a sales schema, keeping its suppliers and anonymizing its events.

    Returns the deleted rows, the rows whose foreign key is set to null, and the orphaned suppliers.
    """
    related, target = _open_for_update(
        spark, data_dir, output_dir, apply, layouts.REGION_REFERENCES
    )
    keys = (
        related.tables["region"]
        .filter(f"r_name = {literal(region)}")
        .selectExpr("r_regionkey AS key")
    )
    return _publish_or_report(
        deletes.plan_cascade_delete(related, "region", keys, shielded=["supplier"]),
        target,
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledgers, batches and calls that are referenced but don't exist.

    Parquet does not enforce foreign keys, so this checks referential integrity. Valid tables give an empty result.
    """
    references = [*layouts.LEDGER_REFERENCES, *layouts.ORIGIN_REFERENCES]
    return impact.find_missing_parents(
        _read_related_tables(spark, data_dir, references)
    )


def resolve_merge_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of merge requests to its final ledger, and detect cycles.

    The ``status`` is ``resolved``, ``missing`` (the final ledger doesn't exist) or ``ring`` (a cycle).
    """
    pending_requests, ledgers = read_tables(spark, data_dir, "move_requests", "ledgers")
    return ledger_trees.resolve_merge_survivors(
        requests.build_key_mapping(pending_requests, Operation.MERGE), ledgers
    )


def ledger_tree_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ledger's root in the hierarchy, and detect missing parents and cycles.

    The ``status`` is ``rooted``, ``broken``, ``in_ring`` or ``below_ring``; the last two mark ledgers in or below
    a cycle, which have no root or depth.
    """
    return ledger_trees.find_root_ledgers(read_table(spark, data_dir, "ledgers"))


def split_key_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each item of the requests' key lists against the ledgers; also registers ``split_to_rows`` for SQL.

    A bulk delete ignores items that are not valid ids, so run this first to catch typos.
    """
    register_functions(spark, "split_to_rows")
    pending_requests, ledgers = read_tables(spark, data_dir, "move_requests", "ledgers")
    known_ledgers = ledgers.selectExpr("ledger_id", "true AS known")
    items = lookup(
        requests.explode_key_lists(pending_requests),
        known_ledgers,
        ["ledger_id"],
        "left",
    )
    return items.selectExpr(
        "request_id", "item_no", "item", "ledger_id", "known IS TRUE AS known"
    )
