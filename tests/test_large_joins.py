"""Joins of tables too large to broadcast scale by adding partitions, keeping partition size bounded."""

import pytest

from fxledger.jobs import JOBS
from fxledger.operators import crowding
from fxledger.operators.combine import lookup
from tests.support.rows import to_sorted_tuples, write_table

MAX_ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(as_if_large, monkeypatch):
    monkeypatch.setattr(crowding, "JOINED_ROWS_PER_TASK", MAX_ROWS_PER_TASK)


def sizes(df, partition_expr="spark_partition_id()"):
    return [
        size
        for _, size in to_sorted_tuples(
            df.selectExpr(f"{partition_expr} AS part").groupBy("part").count()
        )
    ]


def test_released_receipts_have_bounded_partition_size(spark, tmp_path):
    write_table(
        tmp_path,
        "income_book",
        [(n, 7, 1, f"2020-01-0{1 + n % 2}", 1) for n in range(6_000)],
    )
    write_table(tmp_path, "daily_rates", [(20200101, 1, 60)])
    write_table(tmp_path, "rate_quotes", [("USD", "2020-01-02", 1, 61)])
    released_df = JOBS["price_held_receipts"](spark, str(tmp_path))
    assert to_sorted_tuples(released_df, "row_id", "income_value") == [
        (n, 61) for n in range(1, 6_000, 2)
    ]
    assert max(sizes(released_df)) <= MAX_ROWS_PER_TASK


def test_upsert_rewrites_table_with_bounded_file_size(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(
            "names", spark.range(6_000).selectExpr("id", "'old' AS name")
        )
        transaction.upsert(
            "names", spark.range(50).selectExpr("id", "'new' AS name"), ["id"]
        )
    names_df = warehouse.read("names")
    assert to_sorted_tuples(names_df) == [
        (n, "new" if n < 50 else "old") for n in range(6_000)
    ]
    assert max(sizes(names_df, "input_file_name()")) <= 1.5 * MAX_ROWS_PER_TASK


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_repartitioned_join_matches_plain_join_on_null_and_duplicate_keys(spark, how):
    df = spark.range(6_000).selectExpr(
        "id", "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE int(id) END AS owner"
    )
    owners_df = spark.range(1_000).selectExpr(
        "nullif(id DIV 2, 3) AS owner", "id AS detail"
    )
    assert to_sorted_tuples(lookup(df, owners_df, ["owner"], how)) == to_sorted_tuples(
        df.join(owners_df, "owner", how)
    )


def test_hot_key_with_small_share_of_rows_is_spread_across_partitions(spark):
    df = spark.range(20_000).selectExpr("id", "IF(id % 25 = 0, 7, id) AS owner")
    assert (
        max(sizes(lookup(df, spark.range(20_000).toDF("owner"), ["owner"])))
        <= 2 * MAX_ROWS_PER_TASK
    )


def test_large_join_respects_configured_shuffle_partitions(spark, settings):
    num_cores = spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": 5 * num_cores})
    df = spark.range(2 * num_cores * MAX_ROWS_PER_TASK).selectExpr("id + 1 AS owner")
    assert (
        len(sizes(lookup(df, spark.range(9).toDF("owner"), ["owner"], "left_anti")))
        == 5 * num_cores
    )
