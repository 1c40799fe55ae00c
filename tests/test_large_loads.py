"""Loads of tables too large to broadcast scale by adding partitions, keeping partition size bounded."""

import pyarrow.parquet as pq
import pytest

from fxledger.jobs import JOBS
from fxledger.operators import changes, crowding
from fxledger.operators.combine import full_join
from fxledger.operators.ordering import with_window_columns
from fxledger.operators.relations import edits
from fxledger.plans.loads.steps import open_load
from fxledger.storage import files
from tests.support.rows import to_sorted_tuples, write_table

MAX_ROWS_PER_TASK = 100
NUM_LOTS = 4_000


@pytest.fixture(autouse=True)
def small_tasks(as_if_large, monkeypatch):
    monkeypatch.setattr(crowding, "ROWS_PER_TASK", MAX_ROWS_PER_TASK)


def sizes(df, partition_expr="spark_partition_id()"):
    return [
        size
        for _, size in to_sorted_tuples(
            df.selectExpr(f"{partition_expr} AS part").groupBy("part").count()
        )
    ]


def write_books(data_dir, ledger_ids):
    """Write one $5 receipt per entry in `ledger_ids`, all on one date with a rate. Ledger 0's first lot is already in history."""
    write_table(
        data_dir,
        "income_book",
        [(n, ledger_id, 2, "2020-04-01", 5) for n, ledger_id in enumerate(ledger_ids)],
    )
    write_table(data_dir, "income_history", [(1, 0, 20200401, 1, 1, None, 5)])
    write_table(data_dir, "daily_rates", [(20200401, 1, 60)])
    write_table(data_dir, "load_batches", [(1, 20200401)])
    write_table(data_dir, "rate_quotes", [])
    return str(data_dir)


def test_version_id_assignment_has_bounded_partition_size(spark, tmp_path):
    history_df = JOBS["transform_income_history"](
        spark, write_books(tmp_path, range(NUM_LOTS))
    )
    assert to_sorted_tuples(history_df, "version_id", "ledger_id") == [
        (n + 1, n) for n in range(NUM_LOTS)
    ]
    assert (
        max(sizes(history_df.select("version_id"), "input_file_name()"))
        <= 3 * MAX_ROWS_PER_TASK
    )


@pytest.mark.parametrize("owner", ["nullif(id DIV 2, 0)", "IF(id % 10 = 0, NULL, id)"])
def test_window_columns_have_bounded_partition_size(spark, owner):
    df = spark.range(NUM_LOTS).selectExpr("id", f"{owner} AS owner")
    numbered_df = with_window_columns(df, ["owner"], ["id"], position="place")
    assert to_sorted_tuples(numbered_df) == to_sorted_tuples(
        df.selectExpr("*", "row_number() OVER (PARTITION BY owner ORDER BY id)")
    )
    assert max(sizes(numbered_df.filter("place > 0"))) <= 3 * MAX_ROWS_PER_TASK


@pytest.fixture
def compared(monkeypatch):
    """Record the input and output row counts of each partition during change detection."""
    original_diff = changes._differing_lots
    partition_sizes = {"entries": [], "lots": []}

    def diff_spy(entries_df):
        partition_sizes["entries"].extend(sizes(entries_df))
        partition_sizes["lots"].extend(sizes(original_diff(entries_df)))
        return original_diff(entries_df)

    monkeypatch.setattr(changes, "_differing_lots", diff_spy)
    return partition_sizes


def test_change_detection_on_skewed_date_has_bounded_partition_size(
    spark, tmp_path, compared
):
    log_df = JOBS["audit_warehouse_load"](spark, write_books(tmp_path, [0] * NUM_LOTS))
    assert to_sorted_tuples(log_df.filter("step = 'merge_history'"), "row_count") == [
        (NUM_LOTS - 1,)
    ]
    assert max(compared["entries"] + compared["lots"]) <= 2 * MAX_ROWS_PER_TASK


def test_many_versions_of_one_lot_are_not_shuffled_to_one_partition(spark, compared):
    lot_exprs = [
        "0L AS ledger_id",
        "20200401L AS date_id",
        "bigint(NULL) AS exchange_date_id",
    ]
    value_exprs = ["5.0 AS income_usd", "0.0 AS exchange_value", "0.0 AS exchange_rate"]
    receipts_df = spark.range(3).selectExpr(
        "id AS row_id", "2L AS batch_id", *lot_exprs, *value_exprs
    )
    history_df = spark.range(
        NUM_LOTS, numPartitions=NUM_LOTS // MAX_ROWS_PER_TASK
    ).selectExpr(
        "id AS version_id",
        "1 AS lot_order",
        "bigint(NULL) AS end_batch_id",
        *lot_exprs,
        *value_exprs,
    )
    staged_df = changes.stage_changes(receipts_df, history_df)
    assert to_sorted_tuples(staged_df, "action", "lot_order") == [
        ("insert_new", 2),
        ("insert_new", 3),
    ]
    assert max(compared["entries"]) <= 2 * MAX_ROWS_PER_TASK


def write_feed(data_dir):
    """Write a rate feed with one recorded attempt. Loads do not query it as long as all their dates have rates."""
    write_table(data_dir, "feed_answers", [(1, 1, "USD", "2020-04-01", "2020-04-02")])


def test_change_detection_in_feed_load_has_bounded_partition_size(
    spark, tmp_path, compared
):
    write_feed(tmp_path)
    totals_df = JOBS["load_from_rate_feed"](
        spark, write_books(tmp_path, [0] * NUM_LOTS)
    )
    assert to_sorted_tuples(totals_df) == [(0, 2020, 2, 300 * NUM_LOTS, 1)]
    assert max(compared["entries"] + compared["lots"]) <= 2 * MAX_ROWS_PER_TASK


def test_change_detection_on_skewed_date_in_opened_year_has_bounded_partition_size(
    spark, tmp_path, compared
):
    data_dir = write_books(tmp_path, [])
    write_feed(data_dir)
    write_table(
        data_dir, "income_book", [(n, 7, 2, "2023-04-01", 5) for n in range(NUM_LOTS)]
    )
    write_table(data_dir, "daily_rates", [(20200401, 1, 60), (20230401, 1, 70)])
    totals_df = JOBS["open_calendar_years"](spark, data_dir)
    assert to_sorted_tuples(totals_df) == [
        (0, 2020, 2, 300, 300, 1),
        (7, 2023, 2, None, 350 * NUM_LOTS, 1),
    ]
    assert max(compared["entries"] + compared["lots"]) <= 2 * MAX_ROWS_PER_TASK


def test_change_detection_before_and_after_purge_has_bounded_partition_size(
    spark, tmp_path, compared
):
    for table in ("ledgers", "sheet_rows", "workbook_files", "run_log"):
        write_table(tmp_path, table, [])
    write_table(tmp_path, "move_requests", [(1, 1, 7)])
    stages_df = JOBS["purge_loaded_ledgers"](
        spark, write_books(tmp_path, [0] * NUM_LOTS + [7])
    )
    before_purge = (2020, 2, 2, NUM_LOTS + 1, 300 * (NUM_LOTS + 1))
    after_purge = (2020, 2, 1, NUM_LOTS, 300 * NUM_LOTS)
    assert to_sorted_tuples(stages_df) == [
        ("loaded", *before_purge),
        ("purged", *after_purge),
        ("rerun", *after_purge),
    ]
    assert max(compared["entries"] + compared["lots"]) <= 2 * MAX_ROWS_PER_TASK


@pytest.fixture
def fed_to(monkeypatch):
    """Shrink input splits and return a helper that records the input partition sizes of a function that shuffles."""
    monkeypatch.setattr(files, "SPLIT_BYTES", 4_000, raising=False)

    def spy_on(module, function_name):
        original_shuffle = getattr(module, function_name)
        partition_sizes = []

        def shuffle_spy(df, *args):
            partition_sizes.extend(sizes(df))
            return original_shuffle(df, *args)

        monkeypatch.setattr(module, function_name, shuffle_spy)
        return partition_sizes

    return spy_on


def test_feed_load_reads_books_with_bounded_split_size(spark, tmp_path, fed_to):
    write_feed(tmp_path)
    split_sizes = fed_to(changes, "share_out")
    totals_df = JOBS["load_from_rate_feed"](
        spark, write_books(tmp_path, range(NUM_LOTS))
    )
    assert to_sorted_tuples(totals_df) == [
        (ledger_id, 2020, 2, 300, 1) for ledger_id in range(NUM_LOTS)
    ]
    assert max(split_sizes) <= NUM_LOTS // 4


@pytest.mark.parametrize(("own", "used"), [("1g", 32 << 20), ("2m", 2 << 20)])
def test_load_caps_split_size_and_restores_it_after_failure(
    spark, warehouse, settings, own, used
):
    settings({"spark.sql.files.maxPartitionBytes": own})
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), open_load(warehouse, "load"):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(used)
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_join_of_totals_before_and_after_opening_years_has_bounded_partition_size(
    spark, tmp_path
):
    write_feed(tmp_path)
    totals_df = JOBS["open_calendar_years"](
        spark, write_books(tmp_path, range(NUM_LOTS))
    )
    assert to_sorted_tuples(totals_df) == [
        (ledger_id, 2020, 2, 300, 300, 1) for ledger_id in range(NUM_LOTS)
    ]
    assert max(sizes(totals_df)) <= MAX_ROWS_PER_TASK


def test_full_join_keeps_unmatched_and_null_keys(spark):
    left_df = spark.range(300).selectExpr("nullif(id, 0) AS owner", "id AS earlier")
    right_df = spark.range(200, 500).selectExpr(
        "nullif(id, 499) AS owner", "id AS later"
    )
    assert to_sorted_tuples(
        full_join(left_df, right_df, ["owner"])
    ) == to_sorted_tuples(left_df.join(right_df, "owner", "full"))


def test_purge_reads_tables_with_bounded_split_size(spark, tmp_path, fed_to):
    for table in ("ledgers", "sheet_rows", "workbook_files", "run_log"):
        write_table(tmp_path, table, [])
    write_table(tmp_path, "move_requests", [(1, 1, 7)])
    data_dir = write_books(tmp_path, range(NUM_LOTS))
    books_path = tmp_path / "income_book.parquet"
    pq.write_table(
        pq.read_table(books_path), books_path, row_group_size=MAX_ROWS_PER_TASK
    )
    split_sizes = fed_to(edits, "lookup")
    stages_df = JOBS["purge_loaded_ledgers"](spark, data_dir)
    expected_counts = {
        "loaded": NUM_LOTS,
        "purged": NUM_LOTS - 1,
        "rerun": NUM_LOTS - 1,
    }
    assert to_sorted_tuples(stages_df) == [
        (stage, 2020, 2, count, count, 300 * count)
        for stage, count in expected_counts.items()
    ]
    assert max(split_sizes) <= NUM_LOTS // 4
