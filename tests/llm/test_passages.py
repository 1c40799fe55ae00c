"""Tests for repeated-passage removal and the suffix index."""

import random
import re

import pytest

from fxledger.llm.passages import (
    SuffixIndex,
    cut_spans,
    extension,
    index,
    remove_repeated_passages,
)
from fxledger.llm.passages.suffixes import sample_suffixes
from fxledger.storage.scratch import materialize
from tests.llm.brute_force import without_repeats
from tests.llm.corpus import apply_random_edits, generate_text
from tests.support.rows import get_executed_plan


def collect_texts_and_spans(df):
    rows = df.toArrow().to_pylist()
    results = [
        (
            [(span["start"], span["end"]) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for row in rows
    ]
    return [row["text"] for row in rows], results


def generate_overlapping_texts(seed, count):
    """Concatenate overlapping substrings of a few source texts to produce matches of varied lengths and offsets."""
    rng = random.Random(seed)
    sources = [
        generate_text(rng, 60, "de"),
        "".join(rng.choices("ab\0", k=300)),
        "xy" * 100,
        generate_text(rng, 60),
    ]

    def sample_substring():
        source = rng.choice(
            [
                *sources,
                generate_text(rng, 20),
                generate_text(rng, 20),
                apply_random_edits(rng, sources[0], 8),
            ]
        )
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 90)]

    return [
        "".join(sample_substring() for _ in range(rng.randint(0, 6)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(("window", "max_group"), [(32, 4096), (57, 4096), (64, 2)])
def test_removal_matches_brute_force(documents, monkeypatch, window, max_group):
    monkeypatch.setattr(extension, "MAX_GROUP", max_group)
    texts, actual = collect_texts_and_spans(
        remove_repeated_passages(
            documents(generate_overlapping_texts(window, 250)), window, batches=2
        )
    )
    assert actual == without_repeats(texts, window)


def test_handles_edge_case_rows_and_preserves_columns(awkward, as_if_large):
    result_df = remove_repeated_passages(awkward, batches=1)
    assert result_df.columns == [*awkward.columns, "removed_spans", "kept_text"]
    texts, actual = collect_texts_and_spans(result_df)
    assert actual == without_repeats(texts, 200)


def test_index_appends_across_sessions_and_compacts_equal_sized_levels(
    spark, documents, tmp_path, settings
):
    docs = documents(generate_overlapping_texts(1, 120))
    level_sizes = []
    for batch in range(6):
        settings({"spark.sql.shuffle.partitions": 3 + batch % 2})
        suffix_index = SuffixIndex(spark, str(tmp_path), window=48 + batch)
        suffix_index.add(docs.filter(f"doc_id % 6 = {batch}"))
        level_sizes.append(suffix_index.level_sizes)
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1], [4, 1, 1]]
    assert len(suffix_index.unused_folders()) == 6
    texts, actual = collect_texts_and_spans(
        cut_spans(docs, materialize(suffix_index.repeated_spans(docs)))
    )
    assert actual == without_repeats(texts, 48)


def test_levels_use_sort_merge_join_without_shuffle(
    spark, documents, tmp_path, monkeypatch
):
    suffix_index = SuffixIndex(spark, str(tmp_path), window=48)
    plans = []
    suffix_index.add(documents(generate_overlapping_texts(2, 20)))
    monkeypatch.setattr(
        index,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    suffix_index.add(documents(generate_overlapping_texts(3, 20)))
    assert "SortMergeJoin" in plans[-1] and not re.search(r"Exchange", plans[-1])


def test_suffix_sampling_is_sparse_even_for_periodic_text(documents):
    text = generate_text(random.Random(1), 20_000)
    counts = dict(
        sample_suffixes(documents([text, "spam " * 30_000]), 200)
        .groupBy("ref.id")
        .count()
        .collect()
    )
    assert counts[0] < len(text) / 75 and counts[1] < 10


def test_rejects_window_below_minimum_size(documents):
    with pytest.raises(ValueError, match="at least 32 bytes"):
        remove_repeated_passages(documents([]), window=31)
