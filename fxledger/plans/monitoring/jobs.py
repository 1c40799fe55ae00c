"""Jobs that analyze the audit log."""

from pyspark.sql import DataFrame, SparkSession

from fxledger.operators import run_log
from fxledger.sources.tables import read_table


def run_step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly run counts and duration statistics for each load step.

    The median and 95th percentile are exact and not interpolated: each is the duration of an actual call.
    """
    return run_log.compute_monthly_summary(read_table(spark, data_dir, "run_log"))


def run_call_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the call trees, and separate each call's self time from the time spent in its children.

    A call whose parent is missing from the log is treated as a root.
    """
    return run_log.build_call_trees(read_table(spark, data_dir, "run_log"))


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by originating step and error message.

    Callers that only propagated an error are excluded, and numbers in messages are masked so that similar errors
    are grouped together.
    """
    return run_log.find_root_causes(read_table(spark, data_dir, "run_log"))


def overlapping_ledger_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overlapped on the same ledger, violating the single-writer rule.

    Only finished top-level calls are considered. ``overlap_count`` is the number of other concurrent runs.
    """
    return run_log.find_overlapping_runs(read_table(spark, data_dir, "run_log"))


def parse_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each call's logged parameters into queryable name-value pairs.

    ``item_no`` preserves the argument order, and the text is kept exactly as logged.
    """
    return run_log.parse_call_arguments(read_table(spark, data_dir, "run_log"))
