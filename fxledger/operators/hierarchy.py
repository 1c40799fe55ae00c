"""Traversal of parent-child hierarchies of any depth, including those with cycles.

``edges`` has one row per ``node`` with its ``parent``, which may be null or unknown. The operators use
pointer jumping: each pass composes several jumps into one, multiplying the jump length, so the number of
passes is logarithmic in the depth. Every pass is materialized to shared storage.
A single node may be the parent of most others, so joins are broadcast or salted to handle skew.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.operators.combine import (
    estimate_salt_counts,
    lookup,
    salted_join,
    with_runtime_stats,
    union_all,
)
from fxledger.storage.files import is_broadcastable
from fxledger.storage.scratch import materialize, materialize_with_counts

JUMPS_PER_PASS = 4

# When descending from a few seeds, single steps are cheaper than pointer jumping, which self-joins all edges.
STEPWISE_PASSES = 3


def walk_to_roots(edges: DataFrame, label: str | None = None) -> DataFrame:
    """Follow parent edges from every node to its root.

    Returns each ``node`` with ``ends``, which is true if its walk terminates. In that case, ``top`` is the last
    visited node that has a row, ``hops`` is the distance to it and ``ahead`` is its parent: null, or an id without
    a row. Given a ``label`` column, ``path`` holds the slash-separated labels from ``top`` down to the node.
    """
    walks = edges.selectExpr(
        "node",
        "parent AS ahead",
        "node AS top",
        "node AS lowest",
        "0L AS hops",
        "parent IS NULL AS ends",
        f"string({label or 'NULL'}) AS path",
    )
    finished: list[DataFrame] = []
    while True:
        jumps = union_all([*finished, walks])
        for _ in range(_get_jumps_per_pass(jumps) - 1):
            walks = _extend_walks(walks, jumps)
        walks, counts = materialize_with_counts(
            walks, unfinished="NOT ends", just_ended="just_ended"
        )
        walks = walks.drop("just_ended")
        # Depths are contiguous, so if the last jump finished no walk, all remaining walks lead into cycles.
        if not (counts["unfinished"] and counts["just_ended"]):
            return union_all([*finished, walks])
        finished.append(walks.filter("ends"))
        walks = walks.filter("NOT ends")


def _get_jumps_per_pass(jumps: DataFrame) -> int:
    """Return the number of jumps to compose per pass.

    Shuffle joins need their keys counted first, so a pass that cannot broadcast performs only one join.
    """
    return JUMPS_PER_PASS if is_broadcastable(jumps) else 2


def _extend_walks(walks: DataFrame, jumps: DataFrame) -> DataFrame:
    """Extend each unfinished walk by the jump from its ``ahead`` node. Finished walks match no jump."""
    next_jumps = jumps.selectExpr(
        "node AS ahead", "struct(ahead, top, lowest, hops, ends, path) AS jump"
    )
    return lookup(walks, next_jumps, ["ahead"], "left").selectExpr(
        "node",
        "IF(jump IS NULL, ahead, jump.ahead) AS ahead",
        "coalesce(jump.top, top) AS top",
        "least(jump.lowest, lowest) AS lowest",
        "hops + coalesce(jump.hops + 1, 0) AS hops",
        "coalesce(jump.ends, true) AS ends",
        "coalesce(concat(jump.path, '/', path), path) AS path",
        "NOT ends AND coalesce(jump.ends, true) AS just_ended",
    )


def find_cycle_members(walks: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the cycle's smallest node id as ``ring_id``.

    ``walks`` is the output of :func:`walk_to_roots`. Repeatedly doubling the jump length shrinks the set of
    jump targets until only cycle members remain.
    """

    def get_jump_targets(jumps: DataFrame) -> DataFrame:
        return jumps.selectExpr("ahead AS node", "true AS landed_on").distinct()

    cyclic_walks = with_runtime_stats(
        walks.filter("NOT ends").select("node", "ahead", "lowest")
    )
    jumps = cyclic_walks.join(get_jump_targets(cyclic_walks), "node", "left_semi")
    while True:
        next_jumps = jumps.selectExpr(
            "node AS ahead", "ahead AS far_ahead", "lowest AS far_lowest"
        )
        doubled = (
            lookup(jumps, next_jumps, ["ahead"])
            .selectExpr(
                "node",
                "far_ahead AS ahead",
                "least(lowest, far_lowest) AS lowest",
                "far_lowest < lowest AS lowered",
            )
            .join(get_jump_targets(jumps), "node", "left")
        )
        doubled, counts = materialize_with_counts(
            doubled, unsettled="lowered OR landed_on IS NULL"
        )
        if not counts["unsettled"]:
            return doubled.selectExpr("node", "lowest AS ring_id")
        jumps = doubled.filter("landed_on").select("node", "ahead", "lowest")


def aggregate_subtrees(
    edges: DataFrame, values: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``values`` over each ``node`` and its descendants. The edges must be acyclic.

    Partial sums propagate upwards, which avoids building the transitive closure.
    """
    jumps = edges.filter("parent IS NOT NULL").select("node", "parent")
    while True:
        jump_count = _get_jumps_per_pass(jumps)
        ancestors, counts = materialize_with_counts(
            _build_ancestor_table(jumps, jump_count),
            deeper=f"up{jump_count} IS NOT NULL",
        )
        target_cols = ", ".join(
            ["node", *[f"up{step}" for step in range(1, jump_count)]]
        )
        values = (
            values.join(ancestors, "node", "left")
            .selectExpr(f"explode(array({target_cols})) AS node", *by, *sum_cols)
            .filter("node IS NOT NULL")
            .groupBy("node", *by)
            .agg(*[expr(f"sum({column}) AS {column}") for column in sum_cols])
        )
        if not counts["deeper"]:
            return values
        jumps = _select_longest_jumps(ancestors, jump_count)


def _build_ancestor_table(jumps: DataFrame, jump_count: int) -> DataFrame:
    """Return each node's ancestor after one jump (``up1``), two jumps (``up2``) and so on; null beyond the root."""
    ancestors = jumps.selectExpr("node", "parent AS up1")
    for step in range(1, jump_count):
        next_jumps = jumps.selectExpr(f"node AS up{step}", f"parent AS up{step + 1}")
        ancestors = lookup(ancestors, next_jumps, [f"up{step}"], "left").select(
            *ancestors.columns, f"up{step + 1}"
        )
    return ancestors


def _select_longest_jumps(ancestors: DataFrame, jump_count: int) -> DataFrame:
    return ancestors.selectExpr("node", f"up{jump_count} AS parent").filter(
        "parent IS NOT NULL"
    )


def find_descendants(
    edges: DataFrame, seeds: DataFrame, by: Sequence[str] = (), one_parent: bool = True
) -> DataFrame:
    """Return the seeds and their descendants, deduplicated per group to each node's minimum ``level``.

    A child's level is its parent's plus one. Seeds at level 0 are included but not expanded. The search is
    breadth-first and switches to pointer jumping for deep trees. If ``one_parent`` is false, a node may have
    several parents; composing jumps could then multiply the edges, so pointer jumping is disabled.
    """
    jumps = edges.filter("parent IS NOT NULL").select("node", "parent")
    visited = frontier = seeds.select(*by, "node", "level")
    stride, profiled_jumps = 1, None
    for pass_no in itertools.count(1):
        if profiled_jumps is not jumps:
            children = jumps.selectExpr("parent AS node", "node AS child")
            salt_counts = estimate_salt_counts(children, ["node"])
            profiled_jumps = jumps
        candidates = [visited.selectExpr("*", "0 AS at_edge")]
        frontier = frontier.filter("level > 0")
        for step in range(1, JUMPS_PER_PASS + 1):
            expanded = salted_join(children, frontier, ["node"], "inner", salt_counts)
            frontier = expanded.selectExpr(
                *by, "child AS node", f"level + {stride} AS level"
            )
            candidates.append(
                frontier.selectExpr("*", f"{int(step == JUMPS_PER_PASS)} AS at_edge")
            )
        # A node is on the frontier (at_edge) if only the last jump of the pass reaches it at its minimum level.
        min_levels = (
            union_all(candidates)
            .groupBy(*by, "node")
            .agg(expr("min(level * 2L + at_edge) AS best"))
            .selectExpr(
                *by, "node", "int(best DIV 2) AS level", "best % 2 = 1 AS at_edge"
            )
        )
        min_levels, counts = materialize_with_counts(min_levels, at_edge="at_edge")
        visited = min_levels.drop("at_edge")
        if not counts["at_edge"]:
            break
        if one_parent and pass_no >= STEPWISE_PASSES:
            jump_count = _get_jumps_per_pass(jumps)
            frontier, stride = visited, stride * jump_count
            jumps = materialize(
                _select_longest_jumps(
                    _build_ancestor_table(jumps, jump_count), jump_count
                )
            )
        else:
            frontier = min_levels.filter("at_edge").drop("at_edge")
    return visited
