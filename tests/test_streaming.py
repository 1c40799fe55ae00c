"""Tests that streams produce the same tables regardless of input batching, ordering, duplicates or crashes."""

from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from fxledger.definitions import has_sql_definition, read_sql_definition
from fxledger.jobs import JOBS
from fxledger.plans.history.store import HISTORY_TABLE, LATE_BOOKS_TABLE
from fxledger.plans.loads.runs import undo_batches
from fxledger.sources.tables import read_table
from fxledger.storage.warehouse import Warehouse
from fxledger.streaming import books, runner
from fxledger.streaming.runner import write_to_inbox
from tests.support.awkward import write_edge_case_tables, write_empty_tables
from tests.support.expected import REFERENCE_IMPLEMENTATIONS
from tests.support.rows import (
    create_duckdb_database,
    to_multiset,
    to_sorted_tuples,
    write_table,
)

# Maps each job to its streaming source table and a SQL expression that assigns each row to one of three deliveries.
DELIVERIES = {
    "stream_income_books": (
        "income_book",
        "CASE batch_id WHEN 3 THEN 0 WHEN 4 THEN pmod(ledger_id, 3) ELSE 2 END",
    ),
    "stream_workbook_intake": ("workbook_files", "pmod(hash(file_id), 3)"),
    "stream_priced_receipts": ("income_book", "pmod(hash(row_id), 3)"),
    "stream_quarter_income": ("income_book", "pmod(hash(row_id), 3)"),
    "stream_rate_payloads": ("rate_payloads", "pmod(hash(payload_id), 3)"),
    "stream_daily_rates": ("rate_quotes", "pmod(hash(fetched_at, quote_date), 3)"),
    "stream_run_failures": ("run_log", "pmod(hash(log_id), 3)"),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("streamed")
    write_edge_case_tables(folder, seed=2)
    return folder


@contextmanager
def crashing(monkeypatch, after_publishing):
    """Fail the next micro-batch in the block, just before or just after its commit."""
    original_transaction = Warehouse.transaction

    @contextmanager
    def failing_transaction(warehouse):
        initial_marks = warehouse.snapshot().marks
        with original_transaction(warehouse) as transaction:
            yield transaction
            if transaction.marks != initial_marks and not after_publishing:
                raise OSError("power cut")
        if transaction.marks != initial_marks:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Warehouse, "transaction", failing_transaction)
        yield


@pytest.mark.parametrize("job", DELIVERIES)
def test_stream_recovers_from_crashes_between_deliveries(
    spark, tables, tmp_path, monkeypatch, job
):
    source_table, delivery_expr = DELIVERIES[job]
    for table_path in tables.iterdir():
        if table_path.stem != source_table:
            (tmp_path / table_path.name).write_bytes(table_path.read_bytes())

    def write_delivery(delivery_no):
        delivery_df = read_table(spark, str(tables), source_table).filter(
            f"{delivery_expr} = {delivery_no}"
        )
        write_to_inbox(
            delivery_df.repartition(2), str(tmp_path / f"{source_table}.parquet")
        )

    def run_job():
        return JOBS[job](spark, str(tmp_path), str(tmp_path / "warehouse"))

    write_delivery(0)
    with crashing(monkeypatch, after_publishing=True):
        run_job()
    write_delivery(1)
    with crashing(monkeypatch, after_publishing=False):
        run_job()
    write_delivery(2)
    if job in (
        "stream_income_books",
        "stream_workbook_intake",
        "stream_rate_payloads",
        "stream_daily_rates",
    ):
        write_delivery(0)
        write_delivery(2)

    expected = (
        create_duckdb_database(tables).sql(read_sql_definition(job)).fetchall()
        if has_sql_definition(job)
        else REFERENCE_IMPLEMENTATIONS[job](tables)
    )
    assert to_multiset(to_sorted_tuples(run_job())) == to_multiset(expected)


@pytest.fixture
def send_book(frame, warehouse, tmp_path):
    """Return a function that streams a single-receipt book into the history table."""

    def stream_book(ledger_id, batch_id, amount):
        inbox = str(tmp_path / "inbox")
        write_to_inbox(
            frame(
                "income_book", [(batch_id, ledger_id, batch_id, "2020-01-01", amount)]
            ),
            inbox,
        )
        books.start_books_stream(warehouse, inbox).awaitTermination()

    return stream_book


def test_late_book_is_quarantined_and_counted_once(warehouse, send_book):
    for batch_id in (5, 20, 10, 10, 5, 20):
        send_book(7, batch_id, amount=batch_id)
    assert to_sorted_tuples(
        warehouse.read(HISTORY_TABLE), "version_id", "batch_id", "end_batch_id"
    ) == [(1, 5, 20), (2, 20, None)]
    assert to_sorted_tuples(
        warehouse.read(LATE_BOOKS_TABLE), "batch_id", "income_usd"
    ) == [(10, 10)]
    assert warehouse.snapshot().marks[LATE_BOOKS_TABLE] == 1


def test_backlog_is_processed_in_bounded_batches_without_splitting_deliveries(
    frame, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "FILES_PER_BATCH", 2)
    inbox = str(tmp_path / "in box")
    for batch_id in (1, 2):
        book_df = frame(
            "income_book",
            [(row_id, 7, batch_id, "2020-01-01", batch_id) for row_id in range(3)],
        )
        write_to_inbox(book_df.repartitionByRange(3, "row_id"), inbox)
    books.start_books_stream(warehouse, inbox).awaitTermination()
    assert warehouse.snapshot().marks["stream.books"] == 2
    assert (
        to_sorted_tuples(warehouse.read(HISTORY_TABLE), "batch_id", "end_batch_id")
        == [(1, 2)] * 3 + [(2, None)] * 3
    )


def test_cascade_delete_removes_versions_written_by_stream(
    spark, warehouse, send_book, tmp_path
):
    send_book(7, 1, amount=5)
    send_book(8, 1, amount=6)
    write_empty_tables(tmp_path)
    write_table(tmp_path, "move_requests", [(1, 1, 8)])
    JOBS["cascade_delete"](spark, str(tmp_path), warehouse.root, apply=True)
    assert to_sorted_tuples(warehouse.read(HISTORY_TABLE), "ledger_id") == [(7,)]


def test_rolled_back_book_can_be_reingested(frame, warehouse, send_book):
    with warehouse.transaction() as transaction:
        transaction.replace(
            "load_batches", frame("load_batches", [(1, 20200131, "2020-01-31")])
        )
    send_book(7, 2, amount=500)
    undo_batches(warehouse, before=datetime(2020, 2, 1))
    send_book(7, 2, amount=5)
    assert to_sorted_tuples(
        warehouse.read(HISTORY_TABLE), "batch_id", "income_usd"
    ) == [(2, 5)]


def test_held_receipts_are_released_when_their_rate_arrives(frame, warehouse, tmp_path):
    inbox = str(tmp_path / "inbox")
    write_to_inbox(
        frame(
            "income_book",
            [
                (1, 7, 1, "2020-01-01", 1),
                (2, 7, 1, "2020-01-02", 1),
                (3, 7, 1, None, 1),
            ],
        ),
        inbox,
    )
    frame("income_book", [(4, 7, 1, "2020-01-01", 1)]).write.parquet(
        f"{inbox}/_still_being_written"
    )
    query = books.start_receipts_stream(
        warehouse, inbox, frame("daily_rates", [(20200101, 1, 60)]), interval="1 second"
    )
    query.processAllAvailable()
    query.stop()
    assert to_sorted_tuples(warehouse.read(books.HELD_RECEIPTS_TABLE), "row_id") == [
        (2,),
        (3,),
    ]

    assert (
        books.release_held_receipts(
            warehouse, frame("daily_rates", [(20200102, 1, 61)])
        )
        == 1
    )
    assert to_sorted_tuples(
        warehouse.read(books.PRICED_RECEIPTS_TABLE), "row_id", "income_value"
    ) == [(1, 60), (2, 61)]
    assert to_sorted_tuples(warehouse.read(books.HELD_RECEIPTS_TABLE), "row_id") == [
        (3,)
    ]


def test_oversized_amount_is_held_and_late_sale_rate_updates_gain(
    frame, warehouse, tmp_path
):
    inbox = str(tmp_path / "inbox")
    sales = [
        (row_id, 7, 1, "2020-01-01", 10, sale_date, 10)
        for row_id, sale_date in ((1, "2020-01-02"), (2, "2020-01-03"))
    ]
    write_to_inbox(
        frame("income_book", [*sales, (3, 8, 1, "2020-01-01", 99_999_999_999_999)]),
        inbox,
    )
    books.start_receipts_stream(
        warehouse, inbox, frame("daily_rates", [(20200101, 1, 60)])
    ).awaitTermination()
    assert to_sorted_tuples(
        warehouse.read(books.PRICED_RECEIPTS_TABLE), "row_id", "gain_value"
    ) == [(1, 0), (2, 0)]

    assert (
        books.release_held_receipts(
            warehouse, frame("daily_rates", [(20200101, 1, 60), (20200102, 1, 63)])
        )
        == 0
    )
    assert to_sorted_tuples(
        warehouse.read(books.PRICED_RECEIPTS_TABLE), "row_id", "gain_value"
    ) == [(1, 30), (2, 0)]
    assert to_sorted_tuples(
        warehouse.read(books.HELD_RECEIPTS_TABLE), "row_id", "reason"
    ) == [(3, "too_large")]


def test_missing_inbox_raises_error(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        books.start_books_stream(warehouse, str(tmp_path / "nowhere"))
