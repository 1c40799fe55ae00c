"""Small-file and Parquet helpers for any Hadoop-compatible file system.

PySpark has no API for file system access or table size statistics, so this module calls the JVM directly.
No other module does.
"""

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

Counts = dict[str, int]

# Output is only read after its write has returned, so no _SUCCESS marker is needed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Open files per task in a partitioned write. A task only falls back to sorting if it sees more partitions than this.
MAX_OPEN_FILES = 16

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Approximate Parquet bytes read per task under :func:`small_splits`. The decoded rows are many times larger in memory.
SPLIT_BYTES = 32 << 20

# Keyed by (session, setting): the number of active overrides, and the value to restore after the last one exits.
_override_ref_counts: Counter[tuple[str, str]] = Counter()
_original_settings: dict[tuple[str, str], str | None] = {}
_settings_lock = Lock()


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class Folder:
    """A folder on the cluster's file system, accessed through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession, location: str):
        self._system, path = hadoop_path(spark, location)
        self._path = self._system.makeQualified(path)
        self.uri: str = self._path.toString()

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._child(pattern))
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it. Never overwrites an existing file."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.uri}/{new_name} was written by someone else")


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is the total size of its files."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast join threshold."""
    return (
        estimate_size_in_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a scan, including empty files, which produce no rows.

    The scan's existing file listing is parallelized in the JVM, so paths never pass through Python or a query plan.
    """
    spark = scan_df.sparkSession
    listing = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(scan_df._jdf.inputFiles())
    paths_rdd = spark._jsc.parallelize(
        getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava(listing)
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd.rdd(), string_encoder).toDF(),
        spark,
    ).toDF("path")


def schema_ddl(rows: DataFrame, columns: Sequence[str] = ()) -> str:
    """Return the DDL schema string for the given columns (all by default)."""
    types = dict(rows.dtypes)
    return ", ".join(f"`{name}` {types[name]}" for name in columns or types)


@contextmanager
def _override_setting(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it when the last active override in any thread exits."""
    key = spark._jsparkSession.sessionUUID(), setting
    with _settings_lock:
        _original_settings.setdefault(key, spark.conf.get(setting, None))
        spark.conf.set(setting, value)
        _override_ref_counts[key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _override_ref_counts[key] -= 1
            if not _override_ref_counts[key]:
                del _override_ref_counts[key]
                if (original_value := _original_settings.pop(key)) is None:
                    spark.conf.unset(setting)
                else:
                    spark.conf.set(setting, original_value)


def _use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers to avoid the default per-task sort in partitioned writes."""
    return _override_setting(
        spark,
        _MAX_OPEN_FILES_SETTING,
        max(int(spark.conf.get(_MAX_OPEN_FILES_SETTING)), MAX_OPEN_FILES),
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size, and write smaller row groups so later reads can be split the same way.

    A map task for a shuffle with more than 200 partitions buffers its entire input in memory, and by default the
    split size grows with the table up to 128 MB. A lower limit already set on the session is preserved.
    """
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), SPLIT_BYTES)
    with (
        _override_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes),
        _override_setting(spark, "parquet.block.size", SPLIT_BYTES // 4),
    ):
        yield


def write_parquet(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    count: Mapping[str, str] | None = None,
    columns: Sequence[str] = (),
) -> Counts:
    """Write the given columns (all by default) to a new Parquet folder.

    Returns the number of rows matching each named condition in ``count``, observed during the write.
    """
    observation = Observation()
    if count:
        count_exprs = [
            expr(f"count_if({condition}) AS `{name}`")
            for name, condition in count.items()
        ]
        rows = rows.observe(observation, *count_exprs)
    if columns:
        rows = rows.selectExpr(*columns)
    with _use_concurrent_writers(rows.sparkSession) if partition_by else nullcontext():
        rows.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
            location, partitionBy=list(partition_by) or None
        )
    return observation.get if count else {}
