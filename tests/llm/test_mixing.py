"""Tests for weighted source mixing."""

import random
from collections import Counter

import pytest

from fxledger.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.brute_force import compute_mix_targets
from tests.support.rows import get_executed_plan, to_sorted_tuples


@pytest.mark.parametrize(
    "recipe",
    [
        MixConfig((3, 1, 2), budget=1.5, max_repeats=2),
        MixConfig((1, 0), budget=9, max_repeats=3),
        MixConfig({"s1": 5, "s2": 1, "s3": 1, None: 2, "absent": 9}, budget=0.2),
    ],
)
def test_targets_match_iterative_redistribution(documents, recipe, as_if_large):
    rng = random.Random(1)
    sizes = {
        source: rng.choice([0, 1, 5, 5, 40, 300])
        for source in [None, *[f"s{n}" for n in range(60)]]
    }
    docs = documents(
        [
            (n, "w " * size, None, source)
            for n, (source, size) in enumerate(sizes.items())
        ]
    )
    expected = compute_mix_targets(
        sizes, recipe.weights, recipe.budget, recipe.max_repeats
    )
    assert dict(
        to_sorted_tuples(plan_mix(docs, recipe), "source", "target")
    ) == pytest.approx(expected)


def test_fractional_copy_counts_use_stochastic_rounding(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "'only' AS source"
    )
    plans = [
        dict(
            to_sorted_tuples(
                plan_mix(docs, MixConfig([1], budget=2.3, seed=seed)),
                "doc_id",
                "copies",
            )
        )
        for seed in (0, 1)
    ]
    for copies in plans:
        assert set(copies.values()) == {2, 3}
        assert sum(copies.values()) / len(copies) == pytest.approx(2.3, abs=0.015)
    assert plans[0] != plans[1]


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(awkward):
    config = MixConfig((3, 1, 2), budget=1.5)
    planned_copies = Counter()
    for doc_id, copies in to_sorted_tuples(
        plan_mix(awkward, config), "doc_id", "copies"
    ):
        planned_copies[doc_id] += copies
    mixed_df = mix_sources(awkward.repartition(5), config)
    assert mixed_df.columns == awkward.columns and set(
        to_sorted_tuples(mixed_df)
    ) <= set(to_sorted_tuples(awkward))
    assert (
        Counter(doc_id for (doc_id,) in to_sorted_tuples(mixed_df, "doc_id"))
        == planned_copies
    )
    assert "Python" not in get_executed_plan(mixed_df)


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="needs weights"):
        MixConfig(weights)
