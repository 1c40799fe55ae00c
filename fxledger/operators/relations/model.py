"""Data model for tables and the foreign key references between them."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Reference:
    """A foreign key from ``table.column`` to the key of the ``parent`` table.

    When a parent row is deleted, ``on_delete`` decides whether its child rows are deleted too, have the
    column set to null, or are kept as orphans.
    """

    table: str
    column: str
    parent: str
    on_delete: Literal["cascade", "set_null", "keep"] = "cascade"

    def __post_init__(self) -> None:
        if self.on_delete not in ("cascade", "set_null", "keep"):
            raise ValueError(f"unknown delete rule {self.on_delete!r}")

    @classmethod
    def parse(cls, text: str) -> "Reference":
        """Parse a reference such as ``orders.o_custkey=customer``, with an optional delete rule like ``:set_null``."""
        if not (match := re.fullmatch(r"(\w+)\.(\w+)=(\w+)(?::(\w+))?", text)):
            raise ValueError(f"{text!r} is not of the form table.column=parent")
        return cls(*filter(None, match.groups()))


@dataclass(frozen=True)
class RelatedTables:
    """A set of named tables and the foreign key references between them.

    A table's key is an integer column: the one named in ``keys``, or its first column by default. It only
    has to be unique in referenced tables. ``unique_keys`` lists each table's unique constraints: column
    sets on which a move must not create duplicates between rows of different parents.
    """

    tables: Mapping[str, DataFrame]
    references: Sequence[Reference]
    unique_keys: Mapping[str, Sequence[Sequence[str]]] = field(default_factory=dict)
    keys: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for reference in self.references:
            tables_exist = (
                reference.table in self.tables and reference.parent in self.tables
            )
            if (
                not tables_exist
                or reference.column not in self.tables[reference.table].columns
            ):
                raise ValueError(f"{reference} names an unknown table or column")

    def key(self, table: str) -> str:
        return self.keys.get(table) or self.tables[table].columns[0]

    def key_values(self, table: str, alias: str) -> DataFrame:
        """Return the table's keys in a column named ``alias``."""
        return self.tables[table].selectExpr(f"bigint({self.key(table)}) AS {alias}")

    def pointing_at(self, table: str) -> list[Reference]:
        return [reference for reference in self.references if reference.parent == table]

    def below(self, *tables: str) -> set[str]:
        """Return the given tables and every table that references them, directly or transitively."""
        visited = set(tables)
        while (
            frontier := {ref.table for ref in self.references if ref.parent in visited}
            - visited
        ):
            visited |= frontier
        return visited

    def with_references(self, references: Iterable[Reference]) -> "RelatedTables":
        return replace(self, references=list(references))

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "RelatedTables":
        return replace(self, tables={**self.tables, **tables})

    def shielding(self, tables: Iterable[str]) -> "RelatedTables":
        """Return a copy in which deletes do not propagate to the given tables."""
        protected = set(tables)
        return self.with_references(
            replace(ref, on_delete="keep") if ref.table in protected else ref
            for ref in self.references
        )

    def cascading(self) -> "RelatedTables":
        """Return a copy with only the references that cascade on delete."""
        return self.with_references(
            ref for ref in self.references if ref.on_delete == "cascade"
        )
