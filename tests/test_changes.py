"""Tests that change detection gives the same results for unskewed days and for skewed days split into slices."""

import re

import pytest

from fxledger.definitions import read_sql_definition
from fxledger.jobs import JOBS
from fxledger.operators import changes, crowding
from fxledger.operators.books import resolve_date_keys
from fxledger.operators.calendar import BOOKKEEPING_YEARS
from fxledger.operators.changes import replay_books, stage_changes
from fxledger.sources.tables import read_tables
from tests.support.awkward import write_edge_case_tables
from tests.support.rows import (
    create_duckdb_database,
    get_executed_plan,
    to_multiset,
    read_rows,
    to_sorted_tuples,
    write_table,
)


@pytest.fixture(scope="module")
def busy_tables(tmp_path_factory):
    """Write skewed edge-case tables, with a third of the receipts on one day and a third of the versions on one lot."""
    folder = tmp_path_factory.mktemp("busy")
    write_edge_case_tables(folder, seed=3)
    hot_keys = {
        "income_book": {"ledger_id": 2, "income_date": "2020-04-01"},
        "income_history": {"ledger_id": 2, "date_id": 20200401, "lot_order": 1},
    }
    for table, hot_key in hot_keys.items():
        rows = read_rows(folder, table)
        write_table(
            folder,
            table,
            [
                row if index % 3 else {**row, **hot_key}
                for index, row in enumerate(rows)
            ],
        )
    return folder


@pytest.mark.parametrize(
    "job", ["stage_income_changes", "backfill_income_history", "stream_income_books"]
)
def test_results_match_reference_sql_with_skewed_day(
    spark, busy_tables, as_if_large, job
):
    expected = (
        create_duckdb_database(busy_tables).sql(read_sql_definition(job)).fetchall()
    )
    assert to_multiset(
        to_sorted_tuples(JOBS[job](spark, str(busy_tables)))
    ) == to_multiset(expected)


def test_skewed_day_is_numbered_in_slices(spark, busy_tables, as_if_large):
    books_df, history_df = read_tables(
        spark, str(busy_tables), "income_book", "income_history"
    )
    receipts_df = resolve_date_keys(books_df.filter("batch_id = 3"), BOOKKEEPING_YEARS)
    assert "_slice" in get_executed_plan(stage_changes(receipts_df, history_df))


@pytest.mark.parametrize("compare", [stage_changes, replay_books])
def test_days_below_skew_threshold_are_shuffled_once(spark, busy_tables, compare):
    books_df, history_df = read_tables(
        spark, str(busy_tables), "income_book", "income_history"
    )
    plan = get_executed_plan(
        compare(
            resolve_date_keys(books_df.filter("batch_id = 3"), BOOKKEEPING_YEARS),
            history_df,
        )
    )
    assert len(re.findall(r"\bExchange ", plan)) == 1


@pytest.mark.parametrize("ledgers", [1_000, 3_000])
def test_partition_size_stays_bounded_as_lot_count_grows(
    frame, as_if_large, monkeypatch, ledgers
):
    original_differing_lots = changes._differing_lots
    partition_sizes = []

    def spy_differing_lots(entries_df):
        partition_sizes.extend(
            entries_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        return original_differing_lots(entries_df)

    monkeypatch.setattr(crowding, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(changes, "_differing_lots", spy_differing_lots)
    books_df = frame(
        "income_book", [(n, n, 2, "2020-04-01", 5) for n in range(ledgers)]
    )
    history_df = frame("income_history", [(1, 0, 20200401, 1, 1, None, 5)])
    staged_df = stage_changes(
        resolve_date_keys(books_df, BOOKKEEPING_YEARS), history_df
    )
    assert to_sorted_tuples(staged_df, "action", "ledger_id") == [
        ("insert_new", n) for n in range(1, ledgers)
    ]
    assert max(size for _, size in partition_sizes) <= 150


def test_skewed_day_with_small_share_of_lots_is_split_across_partitions(
    frame, as_if_large, monkeypatch
):
    original_numbered_by_day = changes._numbered_by_day
    partition_sizes = []

    def spy_numbered_by_day(*args):
        entries_df = original_numbered_by_day(*args)
        partition_sizes.extend(
            entries_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        return entries_df

    monkeypatch.setattr(crowding, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(changes, "_numbered_by_day", spy_numbered_by_day)
    books_df = frame(
        "income_book",
        [(n, n if n > 200 else 0, 2, "2020-04-01", 5) for n in range(1, 8_000)],
    )
    history_df = frame("income_history", [(1, 0, 20200401, 1, 1, None, 5)])
    staged_df = stage_changes(
        resolve_date_keys(books_df, BOOKKEEPING_YEARS), history_df
    )
    new_lots = [*[(0, n) for n in range(2, 201)], *[(n, 1) for n in range(201, 8_000)]]
    assert to_sorted_tuples(staged_df, "action", "ledger_id", "lot_order") == [
        ("insert_new", *lot) for lot in new_lots
    ]
    assert max(size for _, size in partition_sizes) <= 150
