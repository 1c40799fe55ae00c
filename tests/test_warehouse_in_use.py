"""Integration tests that run batch loads, streams, maintenance and reports in sequence on the same warehouse."""

from datetime import date, datetime

import pytest

from fxledger.jobs import JOBS
from fxledger.operators import changes
from fxledger.plans.calendar.store import store_calendar
from fxledger.plans.history.store import HISTORY_TABLE, LATE_BOOKS_TABLE
from fxledger.plans.loads import runs, steps
from fxledger.plans.views import create_views
from fxledger.plans.workspace import register_tables
from fxledger.storage import warehouse as storage
from fxledger.streaming import books
from fxledger.streaming.runner import write_to_inbox
from tests.support.awkward import write_empty_tables
from tests.support.rows import to_sorted_tuples, write_table

LEDGER_IDS = range(1, 41)
DAY = "2020-01-01"


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a job runner. Each ledger has single-receipt books in batches 1 and 2, for 1 and 2 USD respectively."""
    write_empty_tables(tmp_path)
    rows = [
        (2 * ledger_id + batch_id, ledger_id, batch_id, DAY, batch_id)
        for ledger_id in LEDGER_IDS
        for batch_id in (1, 2)
    ]
    write_table(tmp_path, "income_book", rows)
    write_table(tmp_path, "ledgers", [(ledger_id,) for ledger_id in (*LEDGER_IDS, 99)])
    write_table(
        tmp_path,
        "load_batches",
        [(batch_id, 20200131, f"2020-0{batch_id}-28") for batch_id in (1, 2)],
    )
    write_table(tmp_path, "daily_rates", [(20200101, 1, 60), (20250101, 1, 100)])
    write_table(tmp_path, "run_log", [(1, 1, None, 7, DAY), (2, 1, 1, None, DAY)])

    def run_job(job, *requests, **parameters):
        write_table(
            tmp_path,
            "move_requests",
            [(request_id, *request) for request_id, request in enumerate(requests)],
        )
        return JOBS[job](spark, str(tmp_path), warehouse.root, **parameters)

    return run_job


@pytest.fixture
def bring(frame, warehouse, tmp_path):
    """Return a function that ingests income book rows through a batch load or the stream."""

    def ingest(mode, *rows):
        if mode == "load":
            return runs.run_load(
                warehouse, frame("income_book", rows), frame("rate_quotes", [])
            )
        write_to_inbox(frame("income_book", rows), str(tmp_path / "inbox"))
        return books.start_books_stream(
            warehouse, str(tmp_path / "inbox")
        ).awaitTermination()

    return ingest


def read_history_versions(warehouse, ledger_id):
    return to_sorted_tuples(
        warehouse.read(HISTORY_TABLE).filter(f"ledger_id = {ledger_id}"),
        "batch_id",
        "end_batch_id",
        "income_usd",
    )


def count_new_folders(snapshot_before, warehouse):
    tables = warehouse.snapshot().tables
    return {
        name: len(set(tables[name].folders) - set(table.folders))
        for name, table in snapshot_before.tables.items()
    }


def test_extended_calendar_is_used_by_load_view_and_reports(
    spark, warehouse, run, bring, caplog
):
    run("fill_fact_income")
    book_rows = (1, 7, 5, DAY, 1), (2, 7, 5, "2025-01-01", 1)
    assert to_sorted_tuples(bring("load", *book_rows)) == [(7, 2020, 1, 60)]
    assert "1 receipts lie outside the calendar 2019-01-01/2022-12-31" in caplog.text

    store_calendar(warehouse, date(2023, 1, 1), date(2030, 12, 31))
    totals = to_sorted_tuples(bring("load", *book_rows))
    create_views(warehouse)
    assert (
        totals
        == to_sorted_tuples(spark.table("quarter_income"))
        == [(7, 2020, 1, 60), (7, 2025, 1, 100)]
    )
    assert to_sorted_tuples(JOBS["quarter_income"](spark, warehouse.root)) == totals
    assert to_sorted_tuples(
        JOBS["annual_income_statement"](spark, warehouse.root, year=2025), "title", "q1"
    ) == [(None, 100)]


def test_stream_skips_books_already_processed_by_batch_load(warehouse, run):
    run("run_warehouse_load")
    loaded_history = to_sorted_tuples(warehouse.read(HISTORY_TABLE))
    run("stream_income_books")
    assert to_sorted_tuples(warehouse.read(HISTORY_TABLE)) == loaded_history
    assert to_sorted_tuples(warehouse.read(LATE_BOOKS_TABLE), "batch_id") == [
        (1,)
    ] * len(LEDGER_IDS)


def test_history_batch_ids_increase_when_loads_and_stream_interleave(warehouse, bring):
    bring("stream", (1, 7, 10, DAY, 10))
    bring("load", (1, 7, 9, DAY, 9))
    assert (
        read_history_versions(warehouse, 7) == [(10, None, 10)]
        and warehouse.snapshot().marks[LATE_BOOKS_TABLE] == 1
    )
    bring("load", (1, 7, 11, DAY, 11))
    bring("stream", (1, 7, 11, DAY, 11), (2, 7, 12, DAY, 12), (3, 7, 13, DAY, 13))
    assert read_history_versions(warehouse, 7) == [
        (10, 12, 10),
        (12, 13, 11),
        (13, 14, 12),
        (14, None, 13),
    ]


@pytest.mark.parametrize(
    ("job", "asked", "heir"),
    [
        ("cascade_delete", (1, 7), []),
        ("bulk_delete", (1, 7), []),
        ("merge_ledgers", (3, 7, 99), [99]),
    ],
)
def test_removed_ledger_is_absent_from_all_tables_after_rebuild(
    spark, warehouse, run, job, asked, heir
):
    for setup_job in (
        "run_warehouse_load",
        "stream_priced_receipts",
        "annual_income_statement",
    ):
        run(setup_job)
    run(job, asked, apply=True)
    totals = to_sorted_tuples(
        runs.read_published_totals(warehouse), "ledger_id", "income_value"
    )
    assert totals == [
        (ledger_id, 120) for ledger_id in [*LEDGER_IDS, *heir] if ledger_id != 7
    ]
    runs.run_transform(warehouse)
    runs.rebuild_facts(warehouse)
    assert (
        to_sorted_tuples(
            runs.read_published_totals(warehouse), "ledger_id", "income_value"
        )
        == totals
    )
    snapshot = warehouse.snapshot()
    for name, table in snapshot.tables.items():
        assert (
            "ledger_id" not in table.columns
            or snapshot.read(name).filter("ledger_id = 7").isEmpty()
        ), name


def test_load_preserves_existing_run_log_rows(warehouse, run):
    run("fill_fact_income")
    for apply, expected_deleted in ((False, 2), (True, 2), (True, 0)):
        assert (
            run("cascade_delete", (1, 7), apply=apply)
            .filter("table_name = 'run_log'")
            .count()
            == expected_deleted
        )
    assert to_sorted_tuples(warehouse.read("run_log"), "step") == [
        ("fill_facts",),
        ("rebuild_facts",),
    ]


def test_rollback_and_backfill_modify_warehouse_only_with_apply(warehouse, run):
    run("run_warehouse_load")
    version = warehouse.snapshot().version
    cutoff = datetime(2020, 2, 1)
    assert run("roll_back_batches", before=cutoff).isEmpty()
    assert run("backfill_income_history").count() == 2 * len(LEDGER_IDS)
    with pytest.raises(ValueError, match="give the time"):
        run("roll_back_batches", apply=True)
    assert warehouse.snapshot().version == version

    run("backfill_income_history", apply=True)
    assert read_history_versions(warehouse, 7) == [(1, 2, 1), (2, None, 2)]
    run("roll_back_batches", apply=True, before=cutoff)
    assert to_sorted_tuples(runs.read_published_totals(warehouse), "income_value") == [
        (60,)
    ] * len(LEDGER_IDS)


def test_single_ledger_change_reads_and_writes_one_bucket(
    warehouse, run, bring, monkeypatch
):
    monkeypatch.setattr(storage, "BUCKET_BYTES", 1)
    monkeypatch.setattr(storage, "MAX_BUCKETS", 4)
    run("run_warehouse_load")
    bring("load", (1, 8, 5, DAY, 5))
    assert len(warehouse.snapshot().tables[HISTORY_TABLE].folders) == 4

    input_folder_counts = []

    def spy_on_history_reads(func):
        def wrapper(receipts, history, **options):
            input_folder_counts.append(
                len({file.rpartition("/")[0] for file in history.inputFiles()})
            )
            return func(receipts, history, **options)

        return wrapper

    monkeypatch.setattr(
        steps, "stage_changes", spy_on_history_reads(changes.stage_changes)
    )
    monkeypatch.setattr(
        books, "replay_books", spy_on_history_reads(changes.replay_books)
    )
    for apply_change in (
        lambda: bring("load", (1, 7, 6, DAY, 6)),
        lambda: bring("stream", (1, 7, 7, DAY, 7)),
        lambda: run("bulk_delete", (1, 9), apply=True),
    ):
        snapshot_before = warehouse.snapshot()
        apply_change()
        assert count_new_folders(snapshot_before, warehouse)[HISTORY_TABLE] == 1
    assert input_folder_counts == [1, 1]
    assert (
        read_history_versions(warehouse, 7) == [(3, 5, 2), (5, 7, 6), (7, None, 7)]
        and read_history_versions(warehouse, 9) == []
    )
    assert (
        warehouse.read(HISTORY_TABLE).select("version_id").distinct().count()
        == len(LEDGER_IDS) + 2
    )


def test_delete_with_no_matches_rewrites_no_tables(spark, warehouse, run, tmp_path):
    register_tables(spark, str(tmp_path), warehouse.root)
    run("run_warehouse_load")
    snapshot_before = warehouse.snapshot()
    assert run("bulk_delete", (1, 12345), apply=True).isEmpty()
    assert all(
        warehouse.snapshot().tables[name] == table
        for name, table in snapshot_before.tables.items()
    )


def test_declaring_another_year_reuses_existing_load(spark, data_root, warehouse):
    def declare_year(year):
        return JOBS["declare_year_from_workbooks"](
            spark, str(data_root / "sf0.01"), warehouse.root, year=year
        ).count()

    counts = declare_year(2021), declare_year(2020), declare_year(2021)
    assert counts[0] == counts[2] > 0 and warehouse.read("tax_forms").count() == sum(
        counts[:2]
    )
    assert warehouse.read("load_batches").count() == 1
