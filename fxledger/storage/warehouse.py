"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder under ``tables/``. A versioned commit file under ``commits/`` lists each table's
folders, and readers use the latest version. Changes only become visible once that file is written, so a job
that fails earlier leaves the warehouse unchanged. Existing files are never modified or deleted.

Tables that receive updates are partitioned, and an update rewrites only the affected partitions.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from threading import RLock
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fxledger.concurrency import run_concurrently
from fxledger.operators.combine import lookup
from fxledger.storage.files import (
    MAX_OPEN_FILES,
    Counts,
    Folder,
    schema_ddl,
    estimate_size_in_bytes,
    write_parquet,
)
from fxledger.storage.scratch import create_app_scratch_folder, materialize_with_counts

# Partition column used to route rows to two tables in a single write.
_OUTCOME_COLUMN = "outcome"

# Target bucket size and maximum bucket count, applied whenever a table is fully rewritten.
BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 4_096

# A subset of a table's partition IDs, or None for the whole table.
Partitions = Collection[int] | None


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partitioning: hash buckets of ``key`` if ``buckets`` is set, otherwise the key's integer values."""

    key: str
    buckets: int | None = None

    @property
    def partition(self) -> str:
        """SQL expression for a row's partition ID."""
        return (
            f"pmod(xxhash64(string({self.key})), {self.buckets})"
            if self.buckets
            else self.key
        )


@dataclass(frozen=True)
class StoredTable:
    """Table metadata stored in a commit. ``last_id`` is the table's maximum ID, if the last writer recorded it."""

    schema: str
    folders: Sequence[str]
    layout: PartitionSpec | None = None
    last_id: int | None = None

    @classmethod
    def from_commit(cls, entry: Mapping[str, Any]) -> "StoredTable":
        if entry.get("upserts"):
            raise ValueError(
                "this warehouse has pending upserts; compact it with fxledger 0.1 first"
            )
        layout = entry.get("layout") and PartitionSpec(**entry["layout"])
        return cls(entry["schema"], entry["folders"], layout, entry.get("last_id"))

    @property
    def columns(self) -> set[str]:
        return {column.split()[0] for column in _parse_column_types(self.schema)}

    def folders_of(self, partitions: Partitions) -> list[str]:
        return [
            path
            for path in self.folders
            if partitions is None or int(path.rpartition("=")[2]) in partitions
        ]


@dataclass(frozen=True)
class Destination:
    """A target table for :meth:`Transaction.split` and the columns to write to it."""

    table: str
    columns: Sequence[str]
    append: bool = True


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty and prune."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows with fields in schema order. Arrow avoids a Python worker."""
    if not rows:
        return empty_table(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema).coalesce(1)


class Snapshot:
    """The tables and progress markers as of one commit."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: Mapping[str, StoredTable],
        marks: Mapping[str, Any],
    ):
        self.spark = spark
        self.version = version
        self.tables = dict(tables)
        self.marks = dict(marks)

    def has(self, name: str) -> bool:
        return name in self.tables

    def is_empty(self, name: str) -> bool:
        """Return whether the table has no data files, without running a Spark job."""
        return not (self.has(name) and self.tables[name].folders)

    def read(self, name: str, partitions: Partitions = None) -> DataFrame:
        if not self.has(name):
            raise KeyError(f"the warehouse has no table {name}")
        schema = self.tables[name].schema
        folders = self.tables[name].folders_of(partitions)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_table(self.spark, schema)
        )

    def buckets_of(self, name: str, keys: DataFrame) -> Partitions:
        """Return the buckets that the single-column ``keys`` hash to, or None if no buckets can be pruned."""
        layout = self.tables[name].layout
        if not (layout and layout.buckets and [layout.key] == keys.columns):
            return None
        bucket_ids = {
            bucket
            for (bucket,) in keys.selectExpr(layout.partition).distinct().collect()
        }
        return bucket_ids if len(bucket_ids) < layout.buckets else None

    def read_around(self, name: str, keys: DataFrame) -> DataFrame:
        """Read the table with bucket pruning on the single-column ``keys``. Non-matching rows may be included."""
        return self.read(name, self.buckets_of(name, keys))

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist."""
        return self.read(name) if self.has(name) else template_df.limit(0)


class Transaction(Snapshot):
    """Uncommitted changes on top of a snapshot. Reads see the transaction's own writes.

    Writes return the number of ``rows`` written and the row count for each condition in ``count``.
    """

    def __init__(self, base: Snapshot, root: str):
        super().__init__(base.spark, base.version + 1, base.tables, base.marks)
        self._root = root

    def _new_folder(self, name: str) -> str:
        return f"{self._root}/tables/{name}/{self.version}-{uuid.uuid4().hex}"

    def _check_columns(self, action: str, name: str, schema: str) -> None:
        """Require ``schema`` to include all existing columns. New columns are allowed and are null in older rows."""
        if not self.is_empty(name) and not _parse_column_types(
            self.tables[name].schema
        ) <= _parse_column_types(schema):
            raise ValueError(
                f"cannot {action} ({schema}) to {name} ({self.tables[name].schema})"
            )

    def _record(
        self,
        name: str,
        schema: str,
        retained_folders: Sequence[str],
        new_folders: Sequence[str],
        layout: PartitionSpec | None,
    ) -> None:
        if retained_folders:
            self._check_columns("append", name, schema)
        self.tables[name] = StoredTable(
            schema, [*retained_folders, *new_folders], layout
        )

    def _folders(self, name: str) -> Sequence[str]:
        return self.tables[name].folders if self.has(name) else []

    def _write(
        self,
        name: str,
        rows: DataFrame,
        retained_folders: Sequence[str] = (),
        layout: PartitionSpec | None = None,
        count: Mapping[str, str] | None = None,
        columns: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Counts:
        """Write the rows to a new folder and point the table at ``retained_folders`` plus the new data."""
        folder = self._new_folder(name)
        schema = schema_ddl(rows, columns)
        if layout:
            partition_by = [f"by_{layout.key}"]
            columns = [*columns, *partition_by] if columns else ()
            rows = rows.selectExpr("*", f"{layout.partition} AS by_{layout.key}")
        if layout and (layout.buckets or 0) >= MAX_OPEN_FILES:
            # Without a rebalance, every task writes a file per bucket, which is only cheaper than a shuffle when
            # there are few buckets. Spark splits skewed buckets automatically.
            rows = rows.hint("rebalance", *partition_by)
        counts = write_parquet(
            rows, folder, partition_by, {"rows": "true", **(count or {})}, columns
        )
        new_folders = (
            Folder(self.spark, folder).matching("by_*") if layout else [folder]
        )
        self._record(
            name,
            schema,
            retained_folders,
            new_folders if counts["rows"] else [],
            layout,
        )
        return counts

    def create(self, name: str, schema: str, location: str | None = None) -> None:
        """Create a table if it does not exist, either empty or as a shallow clone of the Parquet at ``location``.

        A shallow clone copies no data: it references the source files, which later writes never modify. Those
        files must remain unchanged until the table is first replaced.
        """
        self.tables.setdefault(
            name,
            StoredTable(schema, [Folder(self.spark, location).uri] if location else []),
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        count: Mapping[str, str] | None = None,
        columns: Sequence[str] = (),
    ) -> Counts:
        """Overwrite the table with the given columns of ``rows`` (all by default)."""
        return self._write(
            name, rows, count=count, columns=columns, partition_by=partition_by
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark,
            *[partial(self.replace, name, df) for name, df in tables.items()],
        )

    def replace_partitions(
        self, name: str, rows: DataFrame, key: str, partitions: Partitions = None
    ) -> Counts:
        """Overwrite the given partitions (all by default). ``key`` is an integer partition column, such as a year."""
        layout, retained_folders = PartitionSpec(key), []
        if partitions is not None and not self.is_empty(name):
            if self.tables[name].layout != layout:
                self._write(name, self.read(name), layout=layout)
            retained_folders = sorted(
                set(self._folders(name)) - set(self.tables[name].folders_of(partitions))
            )
        return self._write(name, rows, retained_folders, layout)

    def rewrite(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        keys: DataFrame | None = None,
        count: Mapping[str, str] | None = None,
        columns: Sequence[str] = (),
    ) -> Counts:
        """Replace the table's rows with the result of applying ``transform`` to them.

        ``keys`` is a single column with the key of every row that is inserted, updated or deleted. If given, only
        the affected buckets are rewritten. An unpartitioned table is bucketed by that column if it is large enough.
        """
        table = self.tables[name]
        buckets = None if keys is None else self.buckets_of(name, keys)
        existing_df = self.read(name, buckets)
        layout = table.layout
        if buckets is None and (layout.buckets if layout else keys is not None):
            bucket_count = min(
                math.ceil(estimate_size_in_bytes(existing_df) / BUCKET_BYTES),
                MAX_BUCKETS,
            )
            layout = (
                PartitionSpec(layout.key if layout else keys.columns[0], bucket_count)
                if bucket_count > 1
                else None
            )
        retained_folders = sorted(set(table.folders) - set(table.folders_of(buckets)))
        return self._write(
            name, transform(existing_df), retained_folders, layout, count, columns
        )

    def compact(self, name: str) -> None:
        """Compact a table whose files come from multiple writes, recomputing its bucket count from its size."""
        if len(set(map(_get_write_folder, self.tables[name].folders))) > 1:
            self.rewrite(name, lambda df: df)

    def append(
        self, name: str, rows: DataFrame, count: Mapping[str, str] | None = None
    ) -> Counts:
        return self._write(
            name,
            rows,
            self._folders(name),
            self.tables[name].layout if self.has(name) else None,
            count,
        )

    def append_missing(self, name: str, rows: DataFrame, keys: Sequence[str]) -> Counts:
        """Append the rows whose key is not already in the table, leaving existing rows unchanged."""
        existing_df = self.read_or_empty(name, rows)
        return self.append(
            name,
            rows.join(existing_df, list(keys), "left_anti").selectExpr(*rows.columns),
        )

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> Counts:
        """Insert the rows, replacing all existing rows with a matching key. Expects only a few rows per key.

        The first key column is the bucketing column.
        """
        if self.is_empty(name):
            return self.replace(name, rows)
        self._check_columns("upsert", name, schema_ddl(rows))
        updates_df, counts = materialize_with_counts(rows, rows="true")

        def merge(existing_df: DataFrame) -> DataFrame:
            return updates_df.unionByName(
                lookup(existing_df, updates_df.select(*keys), keys, "left_anti"),
                allowMissingColumns=True,
            )

        if counts["rows"]:
            self.rewrite(name, merge, updates_df.select(keys[0]))
        return counts

    def split(
        self,
        rows: DataFrame,
        reject_if: str,
        accepted: Destination,
        rejected: Destination,
    ) -> Counts:
        """Route each row to one of two tables in a single pass and return the ``accepted`` and ``rejected`` counts."""
        folder = self._new_folder(accepted.table)
        destinations = {"accepted": accepted, "rejected": rejected}
        routed_df = rows.selectExpr(
            "*", f"IF({reject_if}, 'rejected', 'accepted') AS {_OUTCOME_COLUMN}"
        )
        conditions = {
            outcome: f"{_OUTCOME_COLUMN} = '{outcome}'" for outcome in destinations
        }
        # A column that belongs to only one table is written as null in the other table's files.
        common_columns = [name for name in accepted.columns if name in rejected.columns]
        exclusive_exprs = [
            f"IF({conditions[outcome]}, {name}, NULL) AS {name}"
            for outcome, target in destinations.items()
            for name in target.columns
            if name not in common_columns
        ]
        counts = write_parquet(
            routed_df.selectExpr(*common_columns, *exclusive_exprs, _OUTCOME_COLUMN),
            folder,
            [_OUTCOME_COLUMN],
            conditions,
        )
        for outcome, target in destinations.items():
            retained_folders = self._folders(target.table) if target.append else []
            new_folders = (
                [f"{folder}/{_OUTCOME_COLUMN}={outcome}"] if counts[outcome] else []
            )
            self._record(
                target.table,
                schema_ddl(rows, target.columns),
                retained_folders,
                new_folders,
                layout=None,
            )
        return counts


class Warehouse:
    """A set of tables under one root folder, which defaults to a scratch folder deleted at application shutdown.

    Assumes a single writer at a time. Transactions from threads and streams sharing this instance are serialized
    by a lock; a transaction fails to commit if any other writer has committed since it began.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or create_app_scratch_folder(spark)).uri
        self._commits = Folder(spark, f"{self.root}/commits")
        self._last_seen = Snapshot(spark, 0, {}, {})
        self._turn = RLock()

    @classmethod
    def copy_of(cls, snapshot: Snapshot) -> "Warehouse":
        """Create a scratch warehouse as a shallow clone of the snapshot, sharing its data files."""
        clone = cls(snapshot.spark)
        with clone.transaction() as transaction:
            transaction.tables.update(snapshot.tables)
            transaction.marks.update(snapshot.marks)
        return clone

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version, stride = self._last_seen.version, 1
        while stride:
            if self._commits.has(_commit_file_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._last_seen.version:
            commit = json.loads(self._commits.read_text(_commit_file_name(version)))
            tables = {
                name: StoredTable.from_commit(table)
                for name, table in commit["tables"].items()
            }
            self._last_seen = Snapshot(self.spark, version, tables, commit["marks"])
        return self._last_seen

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites and failed writes. Only delete them while no job is running."""
        referenced = {
            _get_write_folder(folder)
            for table in self.snapshot().tables.values()
            for folder in table.folders
        }
        return sorted(
            set(Folder(self.spark, self.root).matching("tables/*/*")) - referenced
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically on exit. Nothing is committed if the block raises."""
        with self._turn:
            base = self.snapshot()
            transaction = Transaction(base, self.root)
            yield transaction
            if (transaction.tables, transaction.marks) != (base.tables, base.marks):
                self._publish(transaction)

    def _publish(self, transaction: Transaction) -> None:
        tables = {name: asdict(table) for name, table in transaction.tables.items()}
        commit = json.dumps({"tables": tables, "marks": transaction.marks}, indent=1)
        self._commits.publish_text(_commit_file_name(transaction.version), commit)
        self._last_seen = Snapshot(
            self.spark, transaction.version, transaction.tables, transaction.marks
        )


def _get_write_folder(folder: str) -> str:
    """Return the output folder of the write that produced ``folder``, stripping any partition subfolder."""
    parent, _, name = folder.rpartition("/")
    return parent if "=" in name else folder


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_column_types(schema: str) -> set[str]:
    return set(schema.replace("`", "").lower().split(", "))
