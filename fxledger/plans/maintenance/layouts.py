"""Foreign key relationships between the tables, declared here because Parquet does not store them."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from fxledger.operators.relations.model import Reference, RelatedTables
from fxledger.schemas import LOT_KEY

LEDGER_REFERENCES = (
    Reference("ledgers", "parent_id", "ledgers"),
    Reference("income_book", "ledger_id", "ledgers"),
    Reference("income_history", "ledger_id", "ledgers"),
    Reference("sheet_rows", "ledger_id", "ledgers"),
    Reference("workbook_files", "ledger_id", "ledgers"),
    Reference("run_log", "ledger_id", "ledgers"),
    Reference("run_log", "parent_id", "run_log"),
)

# Lineage-only references. They are validated, but changes do not cascade through them.
ORIGIN_REFERENCES = (
    Reference("run_log", "main_id", "run_log"),
    Reference("income_book", "batch_id", "load_batches"),
    Reference("income_history", "batch_id", "load_batches"),
    Reference("income_history", "end_batch_id", "load_batches"),
    Reference("daily_rates", "batch_id", "load_batches"),
)

# Lots from different ledgers must not end up with the same lot key.
UNIQUE_KEYS = {"income_history": [LOT_KEY]}

NATION_REFERENCES = (
    Reference("customer", "c_nationkey", "nation"),
    Reference("supplier", "s_nationkey", "nation"),
    Reference("orders", "o_custkey", "customer"),
    Reference("events", "user_id", "customer", on_delete="set_null"),
    Reference("lineitem", "l_orderkey", "orders"),
    Reference("lineitem", "l_suppkey", "supplier"),
)
REGION_REFERENCES = (Reference("nation", "n_regionkey", "region"), *NATION_REFERENCES)


def find_references_to(table: str) -> list[Reference]:
    """Return the known direct and transitive references to a table, each set to cascade on delete."""
    known_references, parents = (*LEDGER_REFERENCES, *REGION_REFERENCES), {table}
    while (
        new_tables := {ref.table for ref in known_references if ref.parent in parents}
        - parents
    ):
        parents |= new_tables
    return [
        replace(ref, on_delete="cascade")
        for ref in known_references
        if ref.parent in parents
    ]


def get_table_names(references: Sequence[Reference]) -> list[str]:
    """Return the distinct parent and child table names in the references."""
    return list(
        dict.fromkeys(name for ref in references for name in (ref.parent, ref.table))
    )


def read_related_tables(
    read_fn: Callable[[str], DataFrame], references: Sequence[Reference]
) -> RelatedTables:
    """Read the tables that the references connect."""
    return RelatedTables(
        {name: read_fn(name) for name in get_table_names(references)},
        references,
        UNIQUE_KEYS,
    )
