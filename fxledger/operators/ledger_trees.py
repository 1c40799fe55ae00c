"""Ledger management hierarchies and merge chains."""

from pyspark.sql import DataFrame

from fxledger.functions.money import cast_to_total
from fxledger.operators.combine import lookup, with_runtime_stats
from fxledger.operators.hierarchy import (
    walk_to_roots,
    find_cycle_members,
    aggregate_subtrees,
)
from fxledger.operators.valuation import QUARTER_KEY


def _management_links(ledgers: DataFrame) -> DataFrame:
    return ledgers.selectExpr("ledger_id AS node", "parent_id AS parent")


def find_root_ledgers(ledgers: DataFrame) -> DataFrame:
    """Return each ledger's root manager and depth, with a ``status`` that flags broken chains and cycles."""
    walks = walk_to_roots(_management_links(ledgers))
    status = """
        CASE WHEN ends THEN IF(ahead IS NULL, 'rooted', 'broken') ELSE IF(ring_id IS NULL, 'below_ring', 'in_ring') END
    """
    return walks.join(find_cycle_members(walks), "node", "left").selectExpr(
        "node AS ledger_id",
        "IF(ends, top, NULL) AS root_id",
        "IF(ends, int(hops), NULL) AS depth",
        f"{status} AS status",
    )


def roll_up_group_totals(quarter_values: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Sum quarterly income over each managing ledger and its descendants.

    All members of a cycle manage the same group. They are reparented to the member with the smallest id,
    which breaks the cycle, and each receives that member's totals.
    """
    edges = _management_links(ledgers)
    with_cycle_ids = with_runtime_stats(
        edges.join(find_cycle_members(walk_to_roots(edges)), "node", "left")
    )
    tree = with_cycle_ids.selectExpr(
        "node", "IF(ring_id IS NULL, parent, nullif(ring_id, node)) AS parent"
    )
    node_values = quarter_values.selectExpr(
        "ledger_id AS node", *QUARTER_KEY, "1L AS ledger_count", "income_value"
    )
    parent_nodes = (
        edges.filter("parent <> node").selectExpr("parent AS node").distinct()
    )
    managers = with_cycle_ids.join(parent_nodes, "node", "left_semi").selectExpr(
        "node AS manager_id", "coalesce(ring_id, node) AS node"
    )
    totals = aggregate_subtrees(
        tree, node_values, QUARTER_KEY, ["ledger_count", "income_value"]
    )
    return lookup(managers, with_runtime_stats(totals), ["node"]).selectExpr(
        "manager_id",
        *QUARTER_KEY,
        "ledger_count",
        f"{cast_to_total('income_value')} AS income_value",
    )


def resolve_merge_survivors(merges: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Resolve each chain of ``old_key`` to ``new_key`` merges to its surviving ledger."""
    walks = walk_to_roots(merges.selectExpr("old_key AS node", "new_key AS parent"))
    return lookup(
        walks,
        ledgers.selectExpr("ledger_id AS ahead", "true AS known"),
        ["ahead"],
        "left",
    ).selectExpr(
        "node AS old_ledger_id",
        "IF(ends, ahead, NULL) AS final_ledger_id",
        "IF(ends, int(hops) + 1, NULL) AS hops",
        "CASE WHEN NOT ends THEN 'ring' WHEN known THEN 'resolved' ELSE 'missing' END AS status",
    )
