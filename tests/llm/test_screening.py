"""Tests for the Bloom filter that prunes unmatched rows before a join."""

import pytest
from pyspark.sql.functions import spark_partition_id

from fxledger.llm.support import screening
from fxledger.llm.support.screening import split_by_bloom_filter, bloom_filter_join
from fxledger.storage.scratch import materialize
from tests.support.rows import to_sorted_tuples


def test_filter_has_no_false_negatives_and_few_false_positives(spark, as_if_large):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(50_000), materialize(spark.range(0, 50_000, 10)), "id"
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert 5_000 <= candidates_df.count() == 50_000 - unmatched_df.count() < 5_600


@pytest.mark.parametrize(
    ("words", "how"), [(1_000, "left"), (1_000, "inner"), (1, "left"), (1, "left_semi")]
)
def test_matches_plain_join_regardless_of_filter_saturation(
    spark, monkeypatch, words, how
):
    monkeypatch.setattr(screening, "MAX_FILTER_WORDS", words)
    df = spark.range(600).selectExpr(
        "IF(id % 2 = 0, 8, nullif(id % 150, 7)) AS key", "id"
    )
    counts_df = materialize(df.filter("key % 3 > 0").groupBy("key").count())
    assert to_sorted_tuples(
        bloom_filter_join(df, counts_df, "key", "count", how)
    ) == to_sorted_tuples(df.join(counts_df, "key", how))


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large, settings):
    settings(
        {"spark.sql.shuffle.partitions": 60, "spark.sql.adaptive.enabled": "false"}
    )
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    joined_df = bloom_filter_join(
        df, materialize(df.groupBy("key").count()), "key", "count"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2_500
