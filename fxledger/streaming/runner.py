"""Helpers for streaming from an inbox directory and applying each micro-batch to a warehouse exactly once."""

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fxledger.schemas import SCHEMAS
from fxledger.storage.files import Folder, write_parquet
from fxledger.storage.scratch import scratch_scope
from fxledger.storage.warehouse import Transaction, Warehouse, empty_table

# Cap the files per micro-batch so that little work is lost if the query stops while processing a backlog.
FILES_PER_BATCH = 2_000

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def write_to_inbox(rows: DataFrame, inbox: str) -> None:
    """Write rows to an inbox atomically so that they arrive in a single micro-batch.

    Rows are staged in a hidden directory that is then renamed, which requires a file system with atomic renames.
    """
    delivery_id = uuid.uuid4().hex
    write_parquet(rows, f"{inbox}/_{delivery_id}")
    Folder(rows.sparkSession, inbox).rename(f"_{delivery_id}", delivery_id)


def _inbox_glob(spark: SparkSession, inbox: str) -> str:
    """Return the inbox path as a glob pattern, which also allows the inbox to be a single file."""
    parent, name = posixpath.split(inbox.rstrip("/"))
    folder = Folder(spark, parent or ".")
    if not folder.has(name):
        raise FileNotFoundError(f"no inbox at {inbox}")
    return f"{folder.uri}/{{{name}}}"


def read_inbox_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream Parquet files recursively from the inbox, using the declared schema of ``table``."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return reader.schema(SCHEMAS[table]).parquet(_inbox_glob(spark, inbox))


def read_file_path_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the ``path`` of each new file under the inbox, oldest first, for :func:`read_complete_deliveries`."""
    # Disable the unread file cache so that a micro-batch below the file limit contains every available file.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH, maxCachedFiles=0
    )
    return reader.load(_inbox_glob(spark, inbox), "binaryFile", _FILE_SCHEMA).select(
        "path"
    )


def read_complete_deliveries(files_df: DataFrame, table: str) -> DataFrame:
    """Read a micro-batch of files. At the file limit, read their whole directories to avoid partial deliveries.

    The extra files appear again in a later micro-batch, which must treat them as redelivered.
    """
    paths = [path for (path,) in files_df.take(FILES_PER_BATCH)]
    if len(paths) == FILES_PER_BATCH:
        paths = sorted(set(map(posixpath.dirname, paths)))
    spark = files_df.sparkSession
    schema = SCHEMAS[table]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    apply: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies the new or updated rows of each micro-batch in a separate transaction.

    Each commit also records the batch ID. On restart, Spark resumes from its checkpoint in the
    warehouse and may replay the last micro-batch, which is skipped if it was already committed.
    """
    batch_id_key = f"stream.{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.transaction() as transaction:
            if batch_id <= transaction.marks.get(batch_id_key, -1):
                # Spark's state store only advances if the batch is consumed.
                batch_df.write.save(format="noop", mode="append")
            else:
                apply(transaction, batch_df)
                transaction.marks[batch_id_key] = batch_id

    writer = (
        rows.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start()
