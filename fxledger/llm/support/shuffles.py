"""Shuffle file cleanup that keeps multi-pass jobs from running out of disk space."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete a query's shuffle files when it ends instead of at garbage collection.

    Use this for passes that materialize their results, since nothing is ever recomputed from their shuffle files.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
