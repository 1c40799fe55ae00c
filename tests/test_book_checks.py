"""Tests for diffing large income books by row content."""

import pytest

from fxledger.operators import crowding
from fxledger.operators.book_checks import diff_consecutive_books
from tests.support.rows import to_sorted_tuples


@pytest.mark.parametrize("blank_rows", [0, 1_000])
def test_diff_is_aggregated_in_bounded_partitions(
    frame, as_if_large, monkeypatch, blank_rows
):
    monkeypatch.setattr(crowding, "ROWS_PER_TASK", 100)
    old_rows = [(1, amount) for amount in [*range(1_000), *[None] * blank_rows]]
    new_rows = [
        (2, amount) for amount in [*range(900, 1_900), *[None] * (blank_rows + 2)]
    ]
    books_df = frame(
        "income_book",
        [
            (n, 7, batch_id, None, amount)
            for n, (batch_id, amount) in enumerate(old_rows + new_rows)
        ],
    )

    differences = (
        diff_consecutive_books(books_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
    )
    removed = [(amount, -1) for amount in range(900)]
    added = [(amount, 1) for amount in range(1_000, 1_900)]
    assert to_sorted_tuples(differences, "income_usd", "row_change") == [
        (None, 2),
        *removed,
        *added,
    ]
    assert max(differences["task"].value_counts().field("counts").to_pylist()) <= 100
