"""Spark session configuration tuned for these jobs. All jobs also accept a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions caused by a very large ledger, even if this adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables are partitioned by year or outcome; one concurrent writer per partition avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A load generates more classes than the default codegen cache holds, and subsequent loads reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites takes a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("fxledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
