"""Initialize and compact the warehouse that a job runs against."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from fxledger.plans.calendar.store import CALENDAR_MARKER, CALENDAR_TABLE
from fxledger.plans.history.store import HISTORY_TABLE, MERGED_BOOKS_TABLE
from fxledger.plans.intake.landing import WORKBOOK_ROWS_TABLE, read_landed_workbooks
from fxledger.schemas import SCHEMAS
from fxledger.sources.tables import read_parquet_table, table_location
from fxledger.storage.audit import LOG_SCHEMA, LOG_TABLE, NEW_LOG_MARKER
from fxledger.storage.files import Folder, schema_ddl
from fxledger.storage.warehouse import Snapshot, StoredTable, Warehouse


def open_working_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: str
) -> Warehouse:
    """Open the warehouse at ``output_dir``, initializing any missing ``tables`` from ``data_dir``."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        _register_tables(transaction, warehouse.root, data_dir, tables)
    return warehouse


def open_guarded_copy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    apply: bool,
    *tables: str,
) -> tuple[Snapshot, Warehouse | None]:
    """Return a working copy snapshot for a destructive job, and the warehouse if the job may modify it.

    The warehouse at ``output_dir`` is modified only if ``apply`` is set. Without ``output_dir``, the job performs a
    dry run on its own copy. See :func:`open_working_copy` for how tables are initialized.
    """
    if apply and not output_dir:
        raise ValueError("name the warehouse to which the change is to be applied")
    if output_dir and not apply:
        warehouse = Warehouse(spark, output_dir)
        dry_run_snapshot = warehouse.snapshot()
        _register_tables(dry_run_snapshot, warehouse.root, data_dir, tables)
        return dry_run_snapshot, None
    warehouse = open_working_copy(spark, data_dir, output_dir, *tables)
    return warehouse.snapshot(), warehouse


def _register_tables(
    target: Snapshot, root: str, data_dir: str, names: Sequence[str]
) -> None:
    """Register tables by reference, including the source calendar and, with the history, its merged books table."""
    source_warehouse = Warehouse(target.spark, data_dir)
    source = source_warehouse.snapshot()
    folder = Folder(target.spark, data_dir)

    def resolve_table(name: str) -> StoredTable:
        if source.has(name):
            return source.tables[name]
        is_declared = name in SCHEMAS and folder.has(f"{name}.parquet")
        schema = (
            SCHEMAS[name]
            if is_declared
            else schema_ddl(read_parquet_table(target.spark, data_dir, name))
        )
        return StoredTable(schema, [table_location(source_warehouse.root, name)])

    if not target.has(CALENDAR_TABLE) and CALENDAR_MARKER not in target.marks:
        target.marks.update(
            {
                marker: value
                for marker, value in source.marks.items()
                if marker == CALENDAR_MARKER
            }
        )
        names = [*names, *filter(source.has, [CALENDAR_TABLE])]
    if HISTORY_TABLE in names and not target.has(HISTORY_TABLE):
        names = [*names, *filter(source.has, [MERGED_BOOKS_TABLE])]
    if (
        LOG_TABLE in names
        and source_warehouse.root != root
        and target.marks.pop(NEW_LOG_MARKER, False)
    ):
        target.tables[LOG_TABLE] = StoredTable(
            LOG_SCHEMA,
            [*resolve_table(LOG_TABLE).folders, *target.tables[LOG_TABLE].folders],
        )
    target.tables.update(
        {name: resolve_table(name) for name in names if not target.has(name)}
    )


def register_tables(spark: SparkSession, data_dir: str, root: str) -> Warehouse:
    """Open the warehouse at ``root`` and register any missing bookkeeping tables from a Parquet folder."""
    folder = Folder(spark, data_dir)
    names = [name for name in SCHEMAS if folder.has(f"{name}.parquet")]
    if not names:
        raise FileNotFoundError(f"no bookkeeping tables in {data_dir}")
    return open_working_copy(spark, data_dir, root, *names)


def compact_tables(warehouse: Warehouse) -> None:
    """Compact every table built from multiple writes, dropping the rows of superseded workbooks."""
    with warehouse.transaction() as transaction:
        for name, table in list(transaction.tables.items()):
            if name == WORKBOOK_ROWS_TABLE and len(table.folders) > 1:
                transaction.replace(name, read_landed_workbooks(transaction))
            else:
                transaction.compact(name)
