"""Union helpers and skew-tolerant lookup joins."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.operators import crowding
from fxledger.storage.files import is_broadcastable, small_splits
from fxledger.storage.scratch import materialize, materialize_with_counts

# A skewed key gets this many salts for each average task's worth of rows it contains.
SALTS_PER_SHARE = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_runtime_stats(df: DataFrame) -> DataFrame:
    """Give Spark a usable size estimate for an aggregated or filtered DataFrame before it plans a join.

    The planner assumes either is as large as its input, so it is materialized unless it is already broadcastable.
    """
    return df if is_broadcastable(df) else materialize(df)


def full_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join two aggregates with one row per key, scaling the task count with the row count.

    Both are materialized and counted first. Otherwise a fixed number of tasks would each group and sort both at once.
    """
    with small_splits(left.sparkSession):
        sides = [materialize_with_counts(side, rows="true") for side in (left, right)]
    row_count = sum(counts["rows"] for _, counts in sides)
    left, right = [crowding.share_out(side, on, row_count) for side, _ in sides]
    return left.join(right, list(on), "full")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join a large DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise keys are counted first and skewed ones are
    salted. Pass ``count_in`` to count them in a cheaper DataFrame with a similar key distribution to ``df``.
    The task count scales with the row count to keep memory per task bounded.
    """
    profile_df = df if count_in is None else count_in
    if is_broadcastable(lookup_df) or is_broadcastable(profile_df):
        return salted_join(df, lookup_df, on, how, None)
    num_tasks = crowding.get_parallelism(profile_df)
    salt_count_expr, row_count = _profile_key_skew(profile_df, on, num_tasks)
    required_tasks = crowding.estimate_task_count(
        profile_df, row_count, crowding.JOINED_ROWS_PER_TASK
    )
    if required_tasks <= profile_df.sparkSession.sparkContext.defaultParallelism:
        return salted_join(df, lookup_df, on, how, salt_count_expr)
    if required_tasks > num_tasks:
        # More tasks lower the skew threshold, so profile again with finer buckets.
        salt_count_expr, _ = _profile_key_skew(profile_df, on, required_tasks)
    return salted_join(
        df, lookup_df, on, how, salt_count_expr, max(required_tasks, num_tasks)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    salt_count_expr: str | None,
    num_tasks: int | None = None,
) -> DataFrame:
    """Join using the per-key salt counts from :func:`estimate_salt_counts`, in ``num_tasks`` tasks if given.

    A row's salt is a hash of its first three non-key columns and its partition ID, which spreads even exact
    duplicates. Unlike a random salt, it is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")

    def join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        # Spark shuffles the left side to match, and does not coalesce an explicitly requested partition count.
        return left.join(
            right.repartition(num_tasks, *join_keys) if num_tasks else right,
            join_keys,
            how,
        )

    if not salt_count_expr:
        return join(df, lookup_df, list(on))
    hash_columns = [f"`{name}`" for name in df.columns if name not in on][:3]
    salted = df.selectExpr(
        "*",
        f"pmod(hash({', '.join([*hash_columns, 'spark_partition_id()'])}), {salt_count_expr}) AS _salt",
    )
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return join(salted, replicated, [*on, "_salt"]).drop("_salt")


def estimate_salt_counts(df: DataFrame, on: Sequence[str]) -> str | None:
    """Return a SQL expression for each key's salt count, or None if ``df`` is broadcastable or has no skewed keys.

    Keys are counted in a fixed number of hash buckets, and all keys in a skewed bucket are salted.
    """
    return (
        None
        if is_broadcastable(df)
        else _profile_key_skew(df, on, crowding.get_parallelism(df))[0]
    )


def _profile_key_skew(
    df: DataFrame, on: Sequence[str], num_tasks: int
) -> tuple[str | None, int]:
    """Return the salt count SQL expression for ``num_tasks`` tasks (None if no key is skewed) and the row count."""
    column_types = dict(df.dtypes)
    key_expr = ", ".join(f"try_cast({name} AS {column_types[name]})" for name in on)
    bucket_expr = f"pmod(xxhash64({key_expr}), {crowding.get_probe_size(num_tasks)})"
    bucket_sizes = dict(df.groupBy(expr(bucket_expr)).count().collect())
    row_count = sum(bucket_sizes.values())
    salt_map_entries = [
        f"{bucket_id}L, {math.ceil(size * num_tasks / row_count * SALTS_PER_SHARE)}"
        for bucket_id, size in sorted(bucket_sizes.items())
        if crowding.is_skewed(size, row_count, num_tasks)
    ]
    return (
        f"coalesce(try_element_at(map({', '.join(salt_map_entries)}), {bucket_expr}), 1)"
        if salt_map_entries
        else None
    ), row_count
