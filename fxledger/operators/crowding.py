"""Skew thresholds, partition sizing, and limits on the samples collected to detect skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

PROBES_PER_TASK = 16

# Upper bound on the rows a skew probe collects, regardless of table size.
MAX_PROBE_SIZE = 131_072

# Groups below this row count are not worth splitting.
SMALL_GROUP_ROWS = 10_000

# Target row count for tasks that sort or aggregate all their rows in memory.
ROWS_PER_TASK = 250_000

# Join tasks hold only one copy of their rows, so their target is higher.
JOINED_ROWS_PER_TASK = 500_000


def get_parallelism(rows: DataFrame) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(rows: DataFrame, row_count: int, rows_per_task: int) -> int:
    """Return the task count needed to stay within ``rows_per_task``, rounded up to a multiple of the core count."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return math.ceil(row_count / rows_per_task / cores) * cores


def get_probe_size(task_count: int) -> int:
    """Return the number of hash buckets to count or sample, enough to distinguish one task's load from twice that."""
    return min(task_count * PROBES_PER_TASK, MAX_PROBE_SIZE)


def is_skewed(group_rows: float, total_rows: int, task_count: int) -> bool:
    """Return whether a group exceeds half the average task load and is large enough to split.

    The task count is capped at what the probe size can resolve.
    """
    effective_task_count = get_probe_size(task_count) // PROBES_PER_TASK
    return (
        group_rows * effective_task_count * 2 > total_rows
        and group_rows >= SMALL_GROUP_ROWS
    )


def share_out(rows: DataFrame, by: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by key, scaling the partition count with ``row_count`` to keep per-task memory bounded."""
    if row_count <= ROWS_PER_TASK:
        return rows.repartition(*by)
    return rows.repartition(estimate_task_count(rows, row_count, ROWS_PER_TASK), *by)
