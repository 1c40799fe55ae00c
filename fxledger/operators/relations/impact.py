"""Find the rows that depend on given keys, directly or transitively.

Tables are visited in topological order, with one join per foreign key. Only cyclic references, such as
a self-referencing table, need iteration, and only over the keys of the tables in that cycle.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.operators.combine import (
    estimate_salt_counts,
    lookup,
    salted_join,
    with_runtime_stats,
    union_all,
)
from fxledger.operators.hierarchy import find_descendants
from fxledger.operators.relations.model import Reference, RelatedTables
from fxledger.storage.files import is_broadcastable
from fxledger.storage.scratch import materialize


class Reachability:
    """The ``keys`` of each referenced table that can reach a target, with their depth as ``level``.

    Args:
        targets: Distinct rows with the target key in ``node``. Any extra columns group the targets, and
            each group is evaluated separately; without them all targets form a single group.
        follows: Given a reference to the target table, returns a SQL predicate on those extra columns.
            Where it is false, rows that point directly at the target through that reference are ignored.
        pointed_at: Additional tables to compute keys for, even though no reference points at them.
    """

    def __init__(
        self,
        related: RelatedTables,
        table: str,
        targets: DataFrame,
        follows: Callable[[Reference], str] | None = None,
        pointed_at: Collection[str] = (),
    ):
        self.by = [name for name in targets.columns if name != "node"]
        self.keys = {
            table: with_runtime_stats(
                targets.selectExpr(*self.by, "bigint(node) AS node", "0 AS level")
            )
        }
        self._related = related
        self._table = table
        self._follows = follows
        for component in _topological_table_groups(related, table):
            if component[0] in pointed_at or related.pointing_at(component[0]):
                self.keys.update(self._visit(component))

    def references_from(self, table: str) -> list[Reference]:
        """Return the table's outgoing references that may reach a target."""
        return [
            ref
            for ref in self._related.references
            if ref.table == table and ref.parent in self.keys
        ]

    def parents(self, reference: Reference, alias: str) -> DataFrame:
        """Return the parent keys through which the reference reaches a target, in a column named ``alias``."""
        keys = self.keys[reference.parent]
        if self._follows and reference.parent == self._table:
            keys = keys.filter(f"level > 0 OR {self._follows(reference)}")
        return keys.selectExpr(*self.by, f"node AS {alias}", "level + 1 AS level")

    def _visit(self, component: Sequence[str]) -> Mapping[str, DataFrame]:
        related = self._related
        cyclic_refs = [
            ref
            for ref in related.references
            if ref.table in component and ref.parent in component
        ]
        if not cyclic_refs and self._table in component:
            return {}

        # Qualify keys with their table name when the cycle spans several tables.
        def node_expr(table: str, key: str) -> str:
            return (
                f"bigint({key})"
                if len(component) == 1
                else f"struct('{table}' AS name, bigint({key}) AS key)"
            )

        def build_edges(reference: Reference, parent_expr: str) -> DataFrame:
            child_expr = node_expr(reference.table, related.key(reference.table))
            rows = related.tables[reference.table].filter(
                f"{reference.column} IS NOT NULL"
            )
            return rows.selectExpr(f"{child_expr} AS node", f"{parent_expr} AS parent")

        seeds = [
            lookup(
                build_edges(reference, reference.column),
                self.parents(reference, "parent"),
                ["parent"],
            ).drop("parent")
            for table in component
            for reference in self.references_from(table)
        ]
        if self._table in component:
            seeds.append(
                self.keys[self._table].selectExpr(
                    *self.by, f"{node_expr(self._table, 'node')} AS node", "level"
                )
            )
        if cyclic_refs:
            edges = union_all(
                build_edges(ref, node_expr(ref.parent, ref.column))
                for ref in cyclic_refs
            )
            reachable = find_descendants(
                edges,
                union_all(seeds),
                self.by,
                one_parent=len(cyclic_refs) == len(component),
            )
        elif len(seeds) == 1:
            reachable = materialize(seeds[0])
        else:
            reachable = materialize(
                union_all(seeds)
                .groupBy(*self.by, "node")
                .agg(expr("min(level) AS level"))
            )
        if len(component) == 1:
            return {component[0]: reachable}
        return {
            table: reachable.filter(f"node.name = '{table}'").selectExpr(
                *self.by, "node.key AS node", "level"
            )
            for table in component
        }


def _topological_table_groups(related: RelatedTables, table: str) -> list[list[str]]:
    """Group the table and its descendants into strongly connected components, ordered parents first."""
    components: dict[frozenset[str], list[str]] = {}
    for name in sorted(related.below(table)):
        components.setdefault(frozenset(related.below(name)), []).append(name)
    return [
        components[descendants]
        for descendants in sorted(components, key=len, reverse=True)
    ]


def _find_shortest_paths(
    related: RelatedTables, table: str, reachability: Reachability, counted: bool
) -> DataFrame:
    """Return each dependent row once per target, attributed to the first reference on its shortest path."""
    parts = []
    for name, rows in related.tables.items():
        references = reachability.references_from(name)
        fk_aliases = {ref: f"pointer{index}" for index, ref in enumerate(references)}
        rows = rows.selectExpr(
            f"bigint({related.key(name)}) AS row_key",
            "1L AS row_count",
            *[f"bigint({ref.column}) AS {alias}" for ref, alias in fk_aliases.items()],
        )
        if counted and name != table and len(references) == 1:
            rows = rows.groupBy("pointer0").agg(
                expr("min(row_key) AS row_key"), expr("count(*) AS row_count")
            )
        for reference, matches in _match_nearest_references(
            rows, reachability, fk_aliases
        ):
            if name == table:
                matches = matches.filter("row_key <> target_id")
            labels = [f"'{name}' AS table_name", f"'{reference.column}' AS column_name"]
            parts.append(
                matches.selectExpr(
                    *reachability.by, *labels, "level", "row_key", "row_count"
                )
            )
    if not parts:
        raise ValueError(f"nothing points at the table {table}")
    return union_all(parts)


def _match_nearest_references(
    rows: DataFrame, reachability: Reachability, fk_aliases: Mapping[Reference, str]
) -> Iterator[tuple[Reference, DataFrame]]:
    """Yield each reference with the (row, target) pairs for which it gives the shortest path.

    Ties go to the earlier reference. Paths are compared by joining on the row's other foreign keys, which
    needs no unique row ID and so also works for duplicate rows.
    """
    parent_keys = {
        alias: reachability.parents(ref, alias) for ref, alias in fk_aliases.items()
    }
    salt_counts = {
        alias: None if is_broadcastable(keys) else estimate_salt_counts(rows, [alias])
        for alias, keys in parent_keys.items()
    }
    for index, (reference, fk) in enumerate(fk_aliases.items()):
        matches = salted_join(rows, parent_keys[fk], [fk], "inner", salt_counts[fk])
        for other_index, other_fk in enumerate(parent_keys):
            if other_fk != fk:
                other_keys = parent_keys[other_fk].withColumnRenamed(
                    "level", "rival_level"
                )
                has_better_path = (
                    f"rival_level {'<=' if other_index < index else '<'} level"
                )
                joined = salted_join(
                    matches,
                    other_keys,
                    [other_fk, *reachability.by],
                    "left",
                    salt_counts[other_fk],
                )
                matches = joined.filter(f"({has_better_path}) IS NOT TRUE").drop(
                    "rival_level"
                )
        yield reference, matches


def _normalize_targets(keys: DataFrame) -> DataFrame:
    non_null_keys = keys.filter("key IS NOT NULL")
    return non_null_keys.selectExpr(
        "bigint(key) AS target_id", "key AS node", "* EXCEPT (key)"
    ).distinct()


def dependent_rows(related: RelatedTables, table: str, keys: DataFrame) -> DataFrame:
    """Return the ``table_name``, ``column_name``, ``level`` and ``row_key`` of each dependent row per ``target_id``.

    Targets come from the ``key`` column and need not exist in ``table``. A target's own row is always excluded.
    """
    return _find_shortest_paths(
        related,
        table,
        Reachability(related, table, _normalize_targets(keys)),
        counted=False,
    ).drop("row_count")


def count_dependents(
    related: RelatedTables,
    table: str,
    keys: DataFrame,
    follows: Callable[[Reference], str] | None = None,
) -> DataFrame:
    """Return the ``row_count`` of :func:`dependent_rows` per target, table, column and level, without listing them.

    Extra columns in ``keys`` are preserved, and ``follows`` may filter on them; see :class:`Reachability`.
    """
    reachability = Reachability(related, table, _normalize_targets(keys), follows)
    return (
        _find_shortest_paths(related, table, reachability, counted=True)
        .groupBy(*reachability.by, "table_name", "column_name", "level")
        .agg(expr("sum(row_count) AS row_count"))
    )


def find_missing_parents(related: RelatedTables) -> DataFrame:
    """Return foreign key values that have no parent row, with the orphan count per child table and column."""
    parts = []
    for parent in dict.fromkeys(ref.parent for ref in related.references):
        referenced_keys = union_all(
            related.tables[ref.table]
            .filter(f"{ref.column} IS NOT NULL")
            .groupBy(ref.column)
            .count()
            .selectExpr(
                f"'{ref.table}' AS table_name",
                f"'{ref.column}' AS column_name",
                f"bigint({ref.column}) AS missing_key",
                "count AS row_count",
            )
            for ref in related.pointing_at(parent)
        )
        parts.append(
            referenced_keys.join(
                related.key_values(parent, "key"),
                expr("key = missing_key"),
                "left_anti",
            )
        )
    return union_all(parts)
