"""Materialize intermediate tables in the cluster's shared storage.

Materializing truncates lineage, survives executor loss and gives the optimizer accurate size statistics, so
a table is only broadcast when it really is small. Each table is written to its own folder, which is deleted
when the enclosing :func:`scratch_scope` exits, or at application shutdown if there is no scope.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import Context, ContextVar, copy_context

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from fxledger.storage.files import Counts, hadoop_path, schema_ddl, write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "FXLEDGER_SCRATCH_DIR"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to the ``FXLEDGER_SCRATCH_DIR`` environment
    variable and then to ``spark.sql.warehouse.dir``.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if not folder:
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return folder.rstrip("/")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block when it exits. They must not be read afterwards."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def _new_scratch_location(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/fxledger-scratch/{uuid.uuid4().hex}"


def _register_cleanup(fs: JavaObject, path: JavaObject) -> None:
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(fs.delete, path, True)
    else:
        fs.deleteOnExit(path)


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder in shared storage and register it for cleanup."""
    location = _new_scratch_location(spark)
    fs, path = hadoop_path(spark, location)
    fs.mkdirs(path)
    _register_cleanup(fs, path)
    return location


def create_app_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that persists until application shutdown, regardless of the current scope."""
    return Context().run(scratch_folder, spark)


def materialize_with_counts(
    rows: DataFrame, /, **conditions: str
) -> tuple[DataFrame, Counts]:
    """Materialize the rows as a scratch table and return it with the row count for each condition."""
    spark = rows.sparkSession
    location = _new_scratch_location(spark)
    counts = write_parquet(rows, location, count=conditions)
    _register_cleanup(*hadoop_path(spark, location))
    return spark.read.schema(schema_ddl(rows)).parquet(location), counts


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and return a DataFrame that reads from it."""
    return materialize_with_counts(rows)[0]


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then immediately delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_df())
