"""Analyses of the audit log, which has one row per call of a load step."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.operators.combine import lookup
from fxledger.operators.hierarchy import walk_to_roots, aggregate_subtrees
from fxledger.operators.lists import split_to_rows
from fxledger.operators.ordering import exact_quantiles, with_window_columns

HAS_FAILED = "(error_text IS NOT NULL AND error_text <> '')"
COALESCED_STEP = "coalesce(step, '') AS step"


def compute_daily_health(log: DataFrame) -> DataFrame:
    """Count calls, failures, unfinished calls and loaded rows per day and step. Supports streaming input."""
    return log.groupBy(expr("date(started_at) AS run_day"), expr(COALESCED_STEP)).agg(
        expr("count(*) AS call_count"),
        expr(f"count_if({HAS_FAILED}) AS failed_count"),
        expr("count_if(ended_at IS NULL) AS unfinished_count"),
        expr(
            f"coalesce(sum(IF({HAS_FAILED} OR ended_at IS NULL, NULL, row_count)), 0) AS rows_loaded"
        ),
    )


def compute_monthly_summary(log: DataFrame) -> DataFrame:
    """Compute volume metrics and exact duration percentiles per month and step."""
    group_cols = ["run_month", "step"]
    calls = log.selectExpr(
        "trunc(date(started_at), 'month') AS run_month",
        COALESCED_STEP,
        "ledger_id",
        "row_count",
        "duration_ms",
    )
    volume = calls.groupBy(*group_cols).agg(
        expr("count(*) AS call_count"),
        expr("count(DISTINCT ledger_id) AS ledger_count"),
        expr("coalesce(sum(row_count), 0) AS row_total"),
    )
    durations = exact_quantiles(
        calls, group_cols, "duration_ms", {"median_ms": 50, "p95_ms": 95, "max_ms": 100}
    )
    return volume.join(durations.drop("value_count"), group_cols, "left")


def build_call_trees(log: DataFrame) -> DataFrame:
    """Return each call's depth, path, descendant count and self time. Calls in or below a cycle are excluded."""
    calls = log.selectExpr(
        "log_id AS node", "parent_id AS parent", COALESCED_STEP, "duration_ms"
    )
    root_paths = walk_to_roots(calls, label="step")
    acyclic_calls = calls.join(root_paths.filter("NOT ends"), "node", "left_anti")
    subtree_sizes = aggregate_subtrees(
        acyclic_calls, calls.selectExpr("node", "1L AS size"), [], ["size"]
    )
    # Self time is a call's duration minus the durations of its direct children.
    self_time = (
        calls.selectExpr(
            "stack(2, node, duration_ms, NULL, parent, NULL, duration_ms) AS (node, spent, delegated)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(expr("max(spent) - coalesce(sum(delegated), 0) AS own_ms"))
    )
    return (
        root_paths.filter("ends")
        .join(subtree_sizes, "node")
        .join(self_time, "node")
        .selectExpr(
            "node AS log_id",
            "int(hops) AS depth",
            "path",
            "size - 1 AS descendant_count",
            "own_ms",
        )
    )


def find_root_causes(log: DataFrame) -> DataFrame:
    """Aggregate the innermost failed calls by step and error message, with numbers in the message masked."""
    failed_calls = log.filter(HAS_FAILED)
    parents_of_failed = (
        failed_calls.filter("parent_id <> log_id")
        .selectExpr("parent_id AS log_id")
        .distinct()
    )
    # Pre-aggregate the root causes per run before looking up the run's ledger.
    causes_per_run = (
        failed_calls.join(parents_of_failed, "log_id", "left_anti")
        .selectExpr(
            "* EXCEPT (step)",
            COALESCED_STEP,
            "regexp_replace(error_text, '[0-9]+', '#') AS message",
        )
        .groupBy("step", "message", "ledger_id", "main_id")
        .agg(
            expr("count(*) AS causes"),
            expr("min(started_at) AS first_at"),
            expr("max(started_at) AS last_at"),
        )
    )
    run_ledgers = log.filter("ledger_id IS NOT NULL").selectExpr(
        "log_id AS main_id", "ledger_id AS main_ledger_id"
    )
    return (
        lookup(causes_per_run, run_ledgers, ["main_id"], "left", count_in=failed_calls)
        .groupBy("step", "message")
        .agg(
            expr("sum(causes) AS failure_count"),
            expr("count(DISTINCT coalesce(ledger_id, main_ledger_id)) AS ledger_count"),
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
        )
    )


def find_overlapping_runs(log: DataFrame) -> DataFrame:
    """Return finished top-level calls that overlap others on the same ledger, with the overlap count.

    A sweep line over start and end events avoids a self-join. A run's overlap count is the number of runs that
    start before it ends, minus those that end at or before its start, minus one for the run itself.
    """
    run_cols = ["log_id", "ledger_id", "started_at", "ended_at"]
    events = log.filter(
        "parent_id IS NULL AND ledger_id IS NOT NULL AND ended_at > started_at"
    ).selectExpr(
        *run_cols, "stack(2, started_at, 1, ended_at, 0) AS (moment, is_start)"
    )
    running_counts = with_window_columns(
        events,
        ["ledger_id"],
        ["moment", "is_start", "log_id"],
        running={"starts": "is_start", "ends": "1 - is_start"},
    )
    return (
        running_counts.groupBy(*run_cols)
        .agg(expr("sum(IF(is_start = 1, -ends, starts)) - 1 AS overlap_count"))
        .filter("overlap_count > 0")
    )


def parse_call_arguments(log: DataFrame) -> DataFrame:
    """Explode each call's parameters into one row per ``name=value`` item. Items without ``=`` get a null value."""
    return split_to_rows(log.select("log_id", "params"), "params", ";").selectExpr(
        "log_id",
        "item_no",
        "trim(substring_index(item, '=', 1)) AS param_name",
        "IF(contains(item, '='), trim(substr(item, instr(item, '=') + 1)), NULL) AS param_value",
    )
