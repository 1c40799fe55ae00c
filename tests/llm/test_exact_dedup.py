"""Tests for exact deduplication."""

import pytest

from fxledger.llm import exact_dedup
from fxledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.support.rows import get_executed_plan, to_sorted_tuples

ROWS = [
    (1, "Ab"),
    (2, "Ab"),
    (2, "Ab"),
    (3, "ab"),
    (4, "Äb"),
    (5, "äb"),
    (6, None),
    (7, ""),
    (None, "Ab"),
    (None, "z"),
]
DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_smallest_id_and_null_id_only_if_text_is_unique(documents):
    assert to_sorted_tuples(
        find_exact_duplicates(documents(ROWS)), *DEDUP_RESULT_COLUMNS
    ) == [
        (None, None, 1, True),
        (None, 1, 4, False),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (2, 1, 4, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
    ]


def test_keeps_one_copy_of_identical_rows(documents):
    deduped_df = drop_exact_duplicates(documents(ROWS), keep="largest")
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, "z"),
        (2, "Ab"),
        (3, "ab"),
        (4, "Äb"),
        (5, "äb"),
        (7, ""),
    ]


def test_hash_collisions_do_not_affect_results(awkward, monkeypatch, as_if_large):
    expected_report = to_sorted_tuples(find_exact_duplicates(awkward, fold_case=True))
    monkeypatch.setattr(exact_dedup, "HASH_DIGITS", 2)
    assert (
        to_sorted_tuples(find_exact_duplicates(awkward, fold_case=True))
        == expected_report
    )

    deduped_df = drop_exact_duplicates(awkward, fold_case=True)
    assert deduped_df.columns == awkward.columns and set(
        to_sorted_tuples(deduped_df)
    ) <= set(to_sorted_tuples(awkward))
    assert to_sorted_tuples(deduped_df, "doc_id") == [
        (doc_id,)
        for doc_id, *_, is_kept, _ in dict.fromkeys(expected_report)
        if is_kept
    ]


@pytest.mark.parametrize("operator", [find_exact_duplicates, drop_exact_duplicates])
def test_plan_has_no_python_udfs(awkward, operator):
    plan = get_executed_plan(operator(awkward))
    assert "Python" not in plan and "Arrow" not in plan
