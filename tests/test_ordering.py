"""Window operations return the same results whether or not skewed groups are split into slices."""

import math
import random
from itertools import groupby

import pytest

from fxledger.operators import crowding
from fxledger.operators.ordering import assign_ids, exact_quantiles, with_window_columns
from tests.support.rows import get_executed_plan, to_sorted_tuples

SCHEMA = "id BIGINT, owner STRING, moment TIMESTAMP_NTZ, amount BIGINT"


@pytest.fixture(params=["sliced", "whole"])
def slicing(request, monkeypatch):
    if request.param == "sliced":
        monkeypatch.setattr(crowding, "SMALL_GROUP_ROWS", 0)
    return request.param


@pytest.fixture(scope="module")
def rows():
    """Return rows with two hot owner keys (one null) among small groups. Timestamps differ only in microseconds."""
    rng = random.Random(3)
    owners = ["agency"] * 40 + [None] * 30 + [f"trader {n}" for n in range(30)]
    return [
        (
            row_id,
            rng.choice(owners),
            f"2020-01-01 00:00:00.00{rng.randrange(3000):04}",
            rng.choice([None, -2, 5, 9]),
        )
        for row_id in rng.sample(range(-(2**61), 2**61), 1000)
    ]


def get_sorted_groups(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[1]), row[2], row[0]))
    return [
        (owner, list(group))
        for owner, group in groupby(sorted_rows, key=lambda row: row[1])
    ]


def test_window_columns_match_python_reference(frame, rows, slicing):
    windowed_df = with_window_columns(
        frame(SCHEMA, rows),
        ["owner"],
        ["moment", "id"],
        position="place",
        running={"so_far": "amount"},
        overall={"in_all": "amount"},
        previous={"before": "amount"},
    )
    expected = []
    for _, group in get_sorted_groups(rows):
        amounts = [row[3] or 0 for row in group]
        for row_number, row in enumerate(group, 1):
            previous_amount = group[row_number - 2][3] if row_number > 1 else None
            expected.append(
                (
                    row[0],
                    row_number,
                    sum(amounts[:row_number]),
                    sum(amounts),
                    previous_amount,
                )
            )
    assert to_sorted_tuples(
        windowed_df, "id", "place", "so_far", "in_all", "before"
    ) == sorted(expected)
    assert ("_slice" in get_executed_plan(windowed_df)) == (slicing == "sliced")


def test_quantiles_are_exact(frame, rows, slicing):
    rows = [
        (row_id, owner, timestamp, amount and row_id % 300)
        for row_id, owner, timestamp, amount in rows
    ]
    quantiles_df = exact_quantiles(
        frame(SCHEMA, rows), ["owner"], "amount", {"p50": 50, "p95": 95, "p100": 100}
    )
    expected = set()
    for owner, group in get_sorted_groups(rows):
        if amounts := sorted(row[3] for row in group if row[3] is not None):
            ranks = [
                math.ceil(len(amounts) * percentile / 100)
                for percentile in (50, 95, 100)
            ]
            expected.add((owner, len(amounts), *[amounts[rank - 1] for rank in ranks]))
    assert set(to_sorted_tuples(quantiles_df)) == expected


@pytest.mark.parametrize("partitions", [1, 200])
def test_ids_do_not_depend_on_partition_count(
    frame, rows, settings, slicing, partitions
):
    settings({"spark.sql.shuffle.partitions": partitions})
    numbered_df = assign_ids(
        frame(SCHEMA, rows).repartition(3), ["id"], "number", after=40
    )
    assert to_sorted_tuples(numbered_df, "id", "number") == [
        (row[0], number) for number, row in enumerate(sorted(rows), 41)
    ]


def test_skewed_group_is_spread_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS owner", "xxhash64(id) AS id"
    )
    numbered_df = with_window_columns(skewed_df, ["owner"], ["id"], position="place")
    partitions_df = numbered_df.selectExpr(
        "spark_partition_id() AS task", "IF(owner = -1, sign(place), 0) AS dominant"
    )
    hot_key_counts = [
        count
        for _, count in to_sorted_tuples(partitions_df.groupBy("task").sum("dominant"))
    ]
    assert sum(hot_key_counts) == 100_000
    assert max(hot_key_counts) < 40_000
