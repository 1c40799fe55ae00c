"""Skewed joins to a lookup table with few rows per key, where one hot key holds a third of the input rows."""

import pytest

from fxledger.operators.combine import lookup, with_runtime_stats
from tests.support.rows import get_executed_plan, to_sorted_tuples


@pytest.fixture
def rows(spark):
    owner_expr = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN 7 ELSE int(id % 1000) END AS owner"
    return spark.range(0, 120_000, numPartitions=4).selectExpr("id", owner_expr)


@pytest.fixture
def no_help_from_spark(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, no_help_from_spark, how):
    owners_df = spark.range(1000).selectExpr("id DIV 2 AS owner", "id AS detail")
    assert to_sorted_tuples(
        lookup(rows, owners_df, ["owner"], how)
    ) == to_sorted_tuples(rows.join(owners_df, "owner", how))


def test_hot_key_is_spread_across_partitions(spark, rows, no_help_from_spark):
    joined_df = lookup(rows, spark.range(1000).toDF("owner"), ["owner"], "left")
    partitions_df = joined_df.selectExpr(
        "spark_partition_id() AS task", "int(owner = 7) AS dominant"
    )
    assert (
        max(
            size or 0
            for _, size in to_sorted_tuples(
                partitions_df.groupBy("task").sum("dominant")
            )
        )
        < 15_000
    )


def test_duplicate_rows_are_spread_across_partitions(spark, no_help_from_spark):
    duplicates_df = spark.range(0, 64_000, numPartitions=32).selectExpr(
        "id DIV 64000 AS owner"
    )
    joined_df = lookup(
        duplicates_df, spark.range(1000).toDF("owner"), ["owner"], "left_semi"
    )
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) < 24_000


def test_small_aggregate_of_large_table_is_broadcast(rows, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    plan = get_executed_plan(
        lookup(
            rows, with_runtime_stats(rows.groupBy("owner").count()), ["owner"]
        ).filter("count > id")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rejects_outer_join_on_replicated_side(rows):
    with pytest.raises(ValueError, match="cannot be salted"):
        lookup(rows, rows, ["owner"], "full")
