"""Tests that a single-batch load avoids redundant joins and shuffles."""

from datetime import datetime

from fxledger.operators.books import get_latest_books
from fxledger.operators.calendar import BOOKKEEPING_YEARS
from fxledger.operators.changes import stage_changes
from fxledger.plans.history.store import MERGED_BOOKS_TABLE, merge_books
from fxledger.storage import warehouse as storage
from tests.support.rows import get_executed_plan, to_sorted_tuples


def test_get_latest_books_joins_only_if_ledger_has_multiple_books(frame, as_if_large):
    rows = [(1, 1, 5), (2, 2, 6), (3, None, 6), (4, 2, None)]
    latest_df = get_latest_books(frame("income_book", rows))
    assert to_sorted_tuples(latest_df, "row_id") == [(1,), (2,)]
    assert "Join" not in get_executed_plan(latest_df)
    assert to_sorted_tuples(
        get_latest_books(frame("income_book", [*rows, (5, 1, 6)])), "row_id"
    ) == [(2,), (5,)]


def test_receipts_are_joined_to_books_only_if_batch_id_is_reassigned(frame, warehouse):
    calls = []

    def spy_stage_changes(receipts_df, versions_df):
        calls.append(
            (
                "Join" in get_executed_plan(receipts_df),
                to_sorted_tuples(receipts_df, "batch_id"),
            )
        )
        return stage_changes(receipts_df, versions_df)

    with warehouse.transaction() as transaction:
        transaction.replace(
            MERGED_BOOKS_TABLE,
            frame("ledger_id BIGINT, batch_id BIGINT, merged_in BIGINT", [(1, 1, 1)]),
        )
        for book_batch_id, load_batch_id in [(2, 9), (3, 3)]:
            book_df = frame(
                "income_book", [(book_batch_id, 1, book_batch_id, "2020-04-01", 5)]
            )
            merge_books(
                transaction,
                book_df,
                BOOKKEEPING_YEARS,
                spy_stage_changes,
                datetime(2023, 1, 1),
                load_batch_id,
            )
    assert calls == [(False, [(9,)]), (True, [(10,)])]


def test_table_with_few_buckets_is_rewritten_without_shuffle(
    frame, warehouse, monkeypatch
):
    original_write, plans = storage.write_parquet, []

    def spy_write(df, *args):
        plans.append(get_executed_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(storage, "BUCKET_BYTES", 1)
    keys_df = frame("id BIGINT", [(key,) for key in range(400)])
    with warehouse.transaction() as transaction:
        transaction.replace("keys", keys_df)
        monkeypatch.setattr(storage, "write_parquet", spy_write)
        for num_buckets in (3, 20):
            monkeypatch.setattr(storage, "MAX_BUCKETS", num_buckets)
            transaction.rewrite("keys", lambda stored_df: stored_df, keys_df)
            assert len(transaction.tables["keys"].folders) == num_buckets
    assert ["Exchange" in plan for plan in plans] == [False, True]
    assert to_sorted_tuples(warehouse.read("keys")) == to_sorted_tuples(keys_df)
