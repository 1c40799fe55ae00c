"""Skew-tolerant row numbers, running sums, lag values and exact quantiles.

A standard window sorts each group in a single task. This module first uses a bounded sample to detect groups
that are too large for that, then range-partitions them into slices with the sampled rows as boundaries. Windows
run per slice and are offset by the totals of preceding slices. Sampling only affects partitioning: results are
exact for any choice of boundaries. The number of tasks grows with the input, so task size stays bounded.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from fxledger.functions.literals import literal
from fxledger.operators import crowding
from fxledger.storage.files import is_broadcastable

# Boundaries are embedded in the query plan, so their number is capped.
MAX_RANGE_BOUNDARIES = 16_384

# Boundaries are serialized as JSON, whose default timestamp format drops microseconds.
_JSON_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


def with_window_columns(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    *,
    position: str | None = None,
    running: Mapping[str, str] | None = None,
    overall: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add window function columns, splitting skewed groups across tasks.

    Args:
        by: Grouping columns; if empty, the whole table is one group.
        order_by: Ascending sort columns, which must uniquely identify a row within its group.
        position: Output column name for the 1-based row number.
        running: Output names mapped to expressions to sum up to and including the current row; nulls count as 0.
        overall: Output names mapped to expressions to sum over the whole group; nulls count as 0.
        previous: Output names mapped to expressions to take from the preceding row (``lag``).
        sample_from: A cheaper DataFrame with the same ``by`` and ``order_by`` values, to sample instead of ``df``.
    """
    running, overall, previous = running or {}, overall or {}, previous or {}
    boundaries, row_count = _fit_range_boundaries(
        df if sample_from is None else sample_from, by, order_by
    )
    if not boundaries:
        window_exprs = _window_expressions(
            by, order_by, position, running, overall, previous
        )
        return _repartition_for_window(df, by, row_count).selectExpr("*", *window_exprs)

    is_skewed = _is_skewed_group(by, boundaries)
    sliced = _assign_slices(
        df, _place(by, order_by), is_skewed, [boundary.place for boundary in boundaries]
    )
    running_sums = {**running, **({position: "1L"} if position else {})}
    offsets = _compute_slice_offsets(
        sliced.filter(is_skewed), by, order_by, running_sums, overall, previous
    )

    slice_key = [*by, "_slice"]
    window_exprs = _window_expressions(
        slice_key, order_by, position, running, overall, previous
    )
    is_first_in_slice = (
        f"row_number() OVER ({_window_spec(slice_key, order_by)}) = 1 AS _opens_slice"
    )
    join_condition = " AND ".join(
        f"own.{column} <=> carried.{column}" for column in slice_key
    )
    return (
        _repartition_for_window(sliced, slice_key, row_count)
        .selectExpr("*", *window_exprs, is_first_in_slice)
        .alias("own")
        # Safe to broadcast: there is one offset row per slice and at most two slices per boundary.
        .join(broadcast(offsets).alias("carried"), F.expr(join_condition), "left")
        .selectExpr("own.*", "_carried")
        .selectExpr(
            *df.columns,
            *[
                f"{name} + coalesce(_carried.{name}, 0) AS {name}"
                for name in running_sums
            ],
            *[f"coalesce(_carried.{name}, {name}) AS {name}" for name in overall],
            *[
                f"IF(_opens_slice, _carried.{name}, {name}) AS {name}"
                for name in previous
            ],
        )
    )


def assign_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str, after: Column | int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, regardless of how the input is partitioned."""
    return with_window_columns(df, [], order_by, position=id_col).withColumn(
        id_col, col(id_col) + after
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return nearest-rank quantiles of each group's non-null values, with their count as ``value_count``."""
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    ranked = with_window_columns(
        non_null_df.groupBy(*by, value_col).agg(F.expr("count(*) AS repeats")),
        by,
        [value_col],
        running={"last_rank": "repeats"},
        overall={"value_count": "repeats"},
        sample_from=non_null_df,
    )
    quantile_exprs = [
        F.expr(
            f"min({value_col}) FILTER (WHERE last_rank * 100 >= value_count * {percentile}) AS {name}"
        )
        for name, percentile in percentiles.items()
    ]
    return ranked.groupBy(*by, "value_count").agg(*quantile_exprs)


def detect_skewed_groups(
    df: DataFrame, by: Sequence[str], row_key: Sequence[str]
) -> tuple[str | None, int]:
    """Return a SQL predicate matching rows in skewed groups (None if there are none) and the total row count.

    Tasks are sized as in :func:`.crowding.share_out`, so the skew threshold doesn't grow with the table.
    A table that is small enough to broadcast is not scanned, and its row count is reported as 0.
    """
    if is_broadcastable(df):
        return None, 0
    boundaries, row_count = _fit_range_boundaries(df, by, row_key)
    return _is_skewed_group(by, boundaries) if boundaries else None, row_count


def _fit_range_boundaries(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> tuple[list[Row], int]:
    """Return range boundaries and the row count, resampling if the data needs more tasks than first assumed."""
    task_count = crowding.get_parallelism(df)
    boundaries, row_count = _sample_slice_boundaries(df, by, order_by, task_count)
    required_tasks = crowding.estimate_task_count(df, row_count, crowding.ROWS_PER_TASK)
    return (
        _sample_slice_boundaries(df, by, order_by, required_tasks)
        if required_tasks > task_count
        else (boundaries, row_count)
    )


def _repartition_for_window(
    df: DataFrame, by: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition for a window. Inputs that fit in one task are left to Spark, which may avoid the shuffle."""
    return (
        crowding.share_out(df, by, row_count)
        if row_count > crowding.ROWS_PER_TASK
        else df
    )


def _window_spec(by: Sequence[str], order_by: Sequence[str] = ()) -> str:
    clauses = {"PARTITION BY": by, "ORDER BY": order_by}
    return " ".join(
        f"{clause} {', '.join(columns)}"
        for clause, columns in clauses.items()
        if columns
    )


def _window_expressions(
    by: Sequence[str],
    order_by: Sequence[str],
    position: str | None,
    running: Mapping[str, str],
    overall: Mapping[str, str],
    previous: Mapping[str, str],
) -> list[str]:
    ordered_window = _window_spec(by, order_by)
    running_window = f"{ordered_window} ROWS UNBOUNDED PRECEDING"
    return [
        *[
            f"coalesce(sum({expr}) OVER ({running_window}), 0) AS {name}"
            for name, expr in running.items()
        ],
        *(
            [f"bigint(row_number() OVER ({ordered_window})) AS {position}"]
            if position
            else []
        ),
        *[
            f"coalesce(sum({expr}) OVER ({_window_spec(by)}), 0) AS {name}"
            for name, expr in overall.items()
        ],
        *[
            f"lag({expr}) OVER ({ordered_window}) AS {name}"
            for name, expr in previous.items()
        ],
    ]


def _compute_slice_offsets(
    sliced: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    running_sums: Mapping[str, str],
    overall: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Return a ``_carried`` struct per slice with its running-sum offsets, group totals and lag values."""
    sort_key = f"struct({', '.join(order_by)})"
    per_slice = sliced.groupBy(*by, "_slice").agg(
        *[
            F.expr(f"sum({expr}) AS {name}")
            for name, expr in {**running_sums, **overall}.items()
        ],
        *[
            F.expr(f"max_by({expr}, {sort_key}) AS {name}")
            for name, expr in previous.items()
        ],
    )
    ordered_window = _window_spec(by, ["_slice"])
    preceding_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    fields = [
        *[f"sum({name}) OVER ({preceding_window}) AS {name}" for name in running_sums],
        *[f"sum({name}) OVER ({_window_spec(by)}) AS {name}" for name in overall],
        *[f"lag({name}) OVER ({ordered_window}) AS {name}" for name in previous],
    ]
    return per_slice.selectExpr(
        *by, "_slice", f"struct({', '.join(fields)}) AS _carried"
    )


def _group_hash_expr(by: Sequence[str]) -> str:
    return f"xxhash64({', '.join(by) or 0})"


def _is_skewed_group(by: Sequence[str], boundaries: Sequence[Row]) -> str:
    return f"({_group_hash_expr(by)} IN ({', '.join(map(literal, sorted({row.group for row in boundaries})))}))"


def _place(by: Sequence[str], order_by: Sequence[str]) -> str:
    """Return a SQL sort key made of the group hash followed by the ``order_by`` columns."""
    return f"struct({_group_hash_expr(by)} AS _group, {', '.join(order_by)})"


def _sample_slice_boundaries(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], task_count: int
) -> tuple[list[Row], int]:
    """Return sorted range boundaries sampled from skewed groups, and the total row count.

    Each boundary has its ``group`` hash and, in ``place``, its sort key as JSON.
    """
    sample_size = crowding.get_probe_size(task_count)
    key_cols = [*by, *order_by]

    # Taking the minimum hash in each bucket gives a fixed-size uniform sample without needing the row count.
    sample = (
        df.selectExpr(*key_cols, f"xxhash64({', '.join(key_cols)}) AS _draw")
        .groupBy(F.expr(f"pmod(_draw, {sample_size})"))
        .agg(
            F.expr("count(*) AS _rows"),
            *[F.expr(f"min_by({name}, _draw) AS {name}") for name in key_cols],
        )
        .selectExpr("_rows", f"{_place(by, order_by)} AS _place")
        .orderBy("_place")
        .selectExpr(
            "_rows AS bucket_rows",
            "_place._group AS group",
            f"to_json(_place, {_JSON_OPTIONS}) AS place",
        )
        .take(sample_size)
    )
    row_count = sum(row.bucket_rows for row in sample)
    skewed_groups = {
        group
        for group, sample_count in Counter(row.group for row in sample).items()
        if not by
        or crowding.is_skewed(
            row_count * sample_count / len(sample), row_count, task_count
        )
    }
    boundaries = [row for row in sample if row.group in skewed_groups]
    # Boundaries add planning time, so in small tables keep them at least SMALL_GROUP_ROWS / 4 rows apart.
    samples_per_slice = (
        crowding.SMALL_GROUP_ROWS // 4 * len(sample) // max(row_count, 1)
    )
    return (
        boundaries[
            :: max(samples_per_slice, len(boundaries) // MAX_RANGE_BOUNDARIES + 1)
        ],
        row_count,
    )


def _assign_slices(
    df: DataFrame, sort_key: str, is_skewed: str, boundaries: Sequence[str]
) -> DataFrame:
    """Add ``_slice``: the number of boundaries at or before the row in skewed groups, and null elsewhere.

    Uses a binary search with one projection per step, so that it stays within Spark's generated code.
    """
    sliced = df.selectExpr(
        "*", f"{sort_key} AS _place", f"IF({is_skewed}, 0, NULL) AS _slice"
    )
    array_type = f"array<{dict(sliced.dtypes)['_place']}>"
    for step in reversed(range(len(boundaries).bit_length())):
        midpoints = literal(f"[{','.join(boundaries[2**step - 1 :: 2 ** (step + 1)])}]")
        in_upper_half = f"(get(from_json({midpoints}, '{array_type}', {_JSON_OPTIONS}), _slice) <= _place) IS TRUE"
        sliced = sliced.withColumn(
            "_slice", F.expr(f"_slice * 2 + int({in_upper_half})")
        )
    return sliced.drop("_place")
