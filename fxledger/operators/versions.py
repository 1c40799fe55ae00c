"""Queries over the version history: point-in-time snapshots, change tracking and consistency checks.

Versions are aggregated by batch before any window function, so window partitions are bounded by the number of
batches even if the table is heavily skewed toward one ledger or lot.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.functions.money import cast_to_total, total
from fxledger.operators.combine import with_runtime_stats
from fxledger.operators.ordering import with_window_columns
from fxledger.schemas import LOT_KEY, LOT_VALUE_COLUMNS

_PARTITION_BY_LOT = f"PARTITION BY {', '.join(LOT_KEY)}"


def compute_ledger_snapshots(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute each ledger's active lot count, USD received and USD sold as of every registered batch."""
    interval_totals = history.groupBy("ledger_id", "batch_id", "end_batch_id").agg(
        expr("count(*) AS lots"),
        expr(f"{total('income_usd')} AS received"),
        expr(f"{total('exchange_value')} AS sold"),
        expr("max(date_id) AS last_date_id"),
    )
    # Versions with the same end batch only accumulate until that batch. Converting them to running totals, each
    # valid until the next, covers every batch once instead of once per earlier batch.
    end_batch_window = "OVER (PARTITION BY ledger_id, end_batch_id ORDER BY batch_id)"
    running_totals = interval_totals.selectExpr(
        "ledger_id",
        "batch_id AS opened_by",
        f"least(lead(batch_id) {end_batch_window}, end_batch_id) AS closed_by",
        *[
            f"sum({name}) {end_batch_window} AS {name}"
            for name in ("lots", "received", "sold")
        ],
        f"max(last_date_id) {end_batch_window} AS last_date_id",
    )
    batch_ranks = with_runtime_stats(_rank_batches(history, batches))
    return (
        running_totals.join(
            batch_ranks.selectExpr(
                "batch_id AS opened_by", "place AS first_place", "batch_count"
            ),
            "opened_by",
        )
        .join(
            batch_ranks.selectExpr("batch_id AS closed_by", "place AS end_place"),
            "closed_by",
            "left",
        )
        .selectExpr("*", "coalesce(end_place, batch_count) - 1 AS last_place")
        .filter("first_place <= last_place")
        .selectExpr("*", "explode(sequence(first_place, last_place)) AS place")
        .join(batch_ranks.filter("registered").select("place", "batch_id"), "place")
        .groupBy("batch_id", "ledger_id")
        .agg(
            expr("sum(lots) AS lot_count"),
            expr(f"{total('received')} AS income_usd"),
            expr(f"{total('sold')} AS sold_usd"),
            expr("max(last_date_id) AS last_date_id"),
        )
    )


def _rank_batches(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Return one row per batch ID in use, ``registered`` or not. ``place`` is the number of lower registered IDs."""
    referenced_batches = history.selectExpr(
        "explode(array(batch_id, end_batch_id)) AS batch_id", "false AS registered"
    )
    return (
        batches.selectExpr("batch_id", "true AS registered")
        .unionByName(referenced_batches.filter("batch_id IS NOT NULL"))
        .groupBy("batch_id")
        .agg(expr("max(registered) AS registered"))
        .selectExpr(
            "*",
            "count_if(registered) OVER (ORDER BY batch_id) - int(registered) AS place",
            "count_if(registered) OVER () AS batch_count",
        )
    )


def find_inconsistent_lots(history: DataFrame) -> DataFrame:
    """Return the lots with a version whose validity interval is empty, inverted or overlaps another version's."""
    is_valid_interval = "end_batch_id IS NULL OR end_batch_id > batch_id"
    preceding_window = f"OVER ({_PARTITION_BY_LOT} ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    next_start = f"lead(IF(forward > 0, batch_id, NULL)) IGNORE NULLS OVER ({_PARTITION_BY_LOT} ORDER BY batch_id)"
    return (
        history.groupBy(*LOT_KEY, "batch_id")
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(end_batch_id IS NULL) AS current"),
            expr(f"count_if({is_valid_interval}) AS forward"),
            expr(
                f"max(coalesce(end_batch_id - 1, {2**63 - 1})) FILTER (WHERE {is_valid_interval}) AS lives_through"
            ),
        )
        .selectExpr(
            "*",
            f"forward > 1 OR max(lives_through) {preceding_window} >= batch_id OR {next_start} <= lives_through AS overlaps",
        )
        .groupBy(*LOT_KEY)
        .agg(
            expr("sum(versions) AS version_count"),
            expr("sum(current) AS current_count"),
            expr("sum(versions - forward) AS backward_count"),
            expr("sum(IF(overlaps, forward, 0)) AS overlap_count"),
        )
        .filter("backward_count > 0 OR overlap_count > 0")
    )


def summarize_batch_changes(history: DataFrame) -> DataFrame:
    """Count the lots added, changed, removed and re-added per ledger and batch, with the net USD change."""
    events_expr = "stack(2, batch_id, true, income_usd, end_batch_id, false, -income_usd) AS (batch_id, opens, usd)"
    return (
        history.selectExpr(*LOT_KEY, events_expr)
        .filter("batch_id IS NOT NULL")
        .groupBy(*LOT_KEY, "batch_id")
        .agg(
            expr("max(opens) AS opened"),
            expr("max(NOT opens) AS closed"),
            expr("sum(usd) AS usd"),
        )
        .selectExpr(
            "*",
            f"batch_id > min(IF(opened, batch_id, NULL)) OVER ({_PARTITION_BY_LOT}) AS seen_before",
        )
        .groupBy("ledger_id", "batch_id")
        .agg(
            expr("count_if(opened AND NOT closed AND NOT seen_before) AS added"),
            expr("count_if(opened AND closed) AS changed"),
            expr("count_if(NOT opened) AS removed"),
            expr("count_if(opened AND NOT closed AND seen_before) AS returned"),
            expr(f"{total('usd')} AS usd_change"),
        )
    )


def build_revision_trail(history: DataFrame) -> DataFrame:
    """Return every version after a lot's first, with the fields that changed from the previous version."""
    changed_field_exprs = ", ".join(
        f"IF({name} <=> earlier.{name}, NULL, '{name}')" for name in LOT_VALUE_COLUMNS
    )
    return (
        with_window_columns(
            history,
            LOT_KEY,
            ["batch_id", "version_id"],
            position="revision_no",
            previous={
                "earlier": f"struct(version_id, end_batch_id, {', '.join(LOT_VALUE_COLUMNS)})"
            },
        )
        .filter("revision_no > 1")
        .selectExpr(
            "version_id",
            "earlier.version_id AS previous_version_id",
            *LOT_KEY,
            "int(revision_no) AS revision_no",
            f"concat_ws(',', {changed_field_exprs}) AS changed_fields",
            f"{cast_to_total('income_usd - earlier.income_usd')} AS usd_change",
            "(earlier.end_batch_id < batch_id) IS TRUE AS after_pause",
        )
    )
