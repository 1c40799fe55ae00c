"""End-to-end load tests on one small ledger with hand-calculated totals."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from fxledger.operators.calendar import Calendar
from fxledger.operators.rates import upsert_rates
from fxledger.plans.history.store import BATCHES_TABLE, HISTORY_TABLE
from fxledger.plans.loads import runs
from fxledger.plans.loads.facts import FACTS_TABLE, RATES_TABLE
from fxledger.plans.loads.steps import RATE_PERIODS_TABLE, LoadOptions, open_load
from fxledger.plans.rates.landing import QUOTE_QUARANTINE_TABLE
from fxledger.sources.rate_feed import make_recorded_feed
from fxledger.storage.audit import LOG_TABLE, read_last_run, utc_now
from fxledger.storage.warehouse import Warehouse
from tests.support.feed import build_response, record
from tests.support.rows import to_sorted_tuples

FIRST_RUN = datetime(2020, 5, 2, 10)
SECOND_RUN = datetime(2020, 5, 3, 11)

QUOTES = {
    date(2020, 3, 3): "66.1001",
    date(2020, 3, 7): "67.5003",
    date(2020, 3, 11): "72.0005",
    date(2020, 3, 31): "77.7007",
    date(2020, 4, 7): "76.4009",
    date(2020, 4, 28): "74.5001",
}

FIRST_BOOK = {
    1: ("2020-03-02", 50),  # before the first quote
    2: ("2020-03-08", 1000, "2020-03-11", 1000, "71.5"),  # FX gain of 4,500.20
    3: ("2020-03-08", "0.5"),  # 33.75015 rounds up
    4: ("2020-03-30", 200, "2020-04-07", 150, 76),  # FX gain is attributed to Q1
    5: ("2020-04-01", 300, "2020-04-28", 300, 74),  # FX loss is ignored
    6: ("2020-04-29", 70),  # after the last quote
    7: ("2018-12-31", 10),  # outside the calendar
    8: ("2020-04-10", None),
}
SECOND_BOOK = {
    **{
        row_number: values
        for row_number, values in FIRST_BOOK.items()
        if row_number != 3
    },
    2: (
        "2020-03-08",
        1000,
        "2020-03-11",
        1000,
        "71.5049",
    ),  # unchanged when rounded to two decimals
    4: ("2020-03-30", 250, "2020-04-07", 150, 76),
    9: ("2020-04-15", 400),
}
FIRST_TOTALS = [
    (1, 2020, 1, Decimal("87094.4102")),
    (1, 2020, 2, Decimal("23310.2100")),
]
SECOND_TOTALS = [
    (1, 2020, 1, Decimal("90660.6850")),
    (1, 2020, 2, Decimal("53870.5700")),
]


@pytest.fixture(scope="module")
def book(frame):
    def build_book(rows, batch_id=1):
        return frame(
            "income_book",
            [
                (batch_id * 100 + row_number, 1, batch_id, *values)
                for row_number, values in rows.items()
            ],
        )

    return build_book


@pytest.fixture(scope="module")
def quotes(frame):
    conflicting_quotes = [("USD", "2020-03-08", 1, rate) for rate in (1, 2)]
    return frame(
        "rate_quotes",
        [
            *[("USD", day, 1, rate) for day, rate in QUOTES.items()] * 2,
            *conflicting_quotes,
        ],
    )


def test_loads_two_batches_and_rerun_is_idempotent(warehouse, book, quotes):
    assert (
        to_sorted_tuples(runs.run_load(warehouse, book(FIRST_BOOK), quotes, FIRST_RUN))
        == FIRST_TOTALS
    )
    assert to_sorted_tuples(
        warehouse.read(RATE_PERIODS_TABLE), "start_date_id", "end_date_id"
    ) == [(20200301, 20200501)]
    assert [
        warehouse.read(table).count()
        for table in (RATES_TABLE, HISTORY_TABLE, FACTS_TABLE)
    ] == [57, 7, 7]
    assert to_sorted_tuples(warehouse.read(QUOTE_QUARANTINE_TABLE), "quote_date") == [
        (date(2020, 3, 8),)
    ]

    assert (
        to_sorted_tuples(
            runs.run_load(warehouse, book(SECOND_BOOK), quotes, SECOND_RUN)
        )
        == SECOND_TOTALS
    )
    history_df = warehouse.read(HISTORY_TABLE)
    changed_df = history_df.filter("2 IN (batch_id, end_batch_id)")
    assert to_sorted_tuples(
        changed_df,
        "version_id",
        "date_id",
        "batch_id",
        "end_batch_id",
        "created_at",
        "changed_at",
    ) == [
        (3, 20200308, 1, 2, FIRST_RUN, SECOND_RUN),
        (4, 20200330, 1, 2, FIRST_RUN, SECOND_RUN),
        (8, 20200330, 2, None, SECOND_RUN, None),
        (9, 20200415, 2, None, SECOND_RUN, None),
    ]
    assert to_sorted_tuples(warehouse.read(BATCHES_TABLE)) == [
        (1, 20200502, FIRST_RUN),
        (2, 20200503, SECOND_RUN),
    ]

    for noop_book in (SECOND_BOOK, {7: FIRST_BOOK[7]}):
        assert (
            to_sorted_tuples(runs.run_load(warehouse, book(noop_book), quotes))
            == SECOND_TOTALS
        )
        assert to_sorted_tuples(warehouse.read(HISTORY_TABLE)) == to_sorted_tuples(
            history_df
        )
    assert to_sorted_tuples(warehouse.read(QUOTE_QUARANTINE_TABLE), "quote_date") == [
        (date(2020, 3, 8),)
    ]


def test_stages_run_individually_from_rate_feed(frame, warehouse, book):
    def build_payload(payload_id, start_date, end_date):
        records = [
            record(f"{day:%d.%m.%Y}", rate)
            for day, rate in QUOTES.items()
            if start_date <= day <= end_date
        ]
        return (
            payload_id,
            "USD",
            start_date,
            end_date,
            FIRST_RUN,
            build_response(*records),
        )

    payloads = [
        build_payload(1, date(2020, 3, 1), date(2020, 4, 24)),
        build_payload(2, date(2020, 4, 25), date(2020, 5, 1)),
    ]
    with pytest.raises(RuntimeError, match="no_answer"):
        partial_feed = make_recorded_feed(frame("rate_payloads", payloads[:1]))
        runs.run_extract(
            warehouse,
            book(FIRST_BOOK),
            runs.make_feed_quote_source(partial_feed, FIRST_RUN.date()),
        )
    assert list(warehouse.snapshot().tables) == [LOG_TABLE]
    failed_steps_df = read_last_run(warehouse).filter("error_text LIKE '%no_answer'")
    assert to_sorted_tuples(failed_steps_df, "step") == [
        ("extract",),
        ("fetch_quotes",),
    ]

    quote_source = runs.make_feed_quote_source(
        make_recorded_feed(frame("rate_payloads", payloads)), FIRST_RUN.date()
    )
    assert runs.run_extract(warehouse, book(FIRST_BOOK), quote_source) == 1
    runs.run_transform(warehouse)
    runs.rebuild_facts(warehouse)
    assert to_sorted_tuples(runs.read_published_totals(warehouse)) == FIRST_TOTALS


def test_load_options_price_receipts_left_unpriced_by_default(warehouse, book, quotes):
    receipts_df = book({1: ("2020-03-30", 1, "2020-04-30", 1)})
    options = LoadOptions(cover_exchange_dates=True, extend_last=True)
    assert to_sorted_tuples(
        runs.run_load(warehouse, receipts_df, quotes, options=options)
    ) == [(1, 2020, 1, Decimal("74.5001"))]

    def fail_if_called(periods):
        raise AssertionError("no day is missing")

    runs.run_extract(warehouse, receipts_df, fail_if_called, options=options)


def test_interrupted_backfill_resumes_from_last_committed_batch(
    spark, warehouse, book, quotes
):
    books_df = book(FIRST_BOOK, 10).unionByName(book(SECOND_BOOK, 20))
    totals_during_load = []

    def stop_at_second_batch(batch_id):
        if batch_id == 20:
            totals_during_load.extend(
                to_sorted_tuples(
                    runs.read_published_totals(Warehouse(spark, warehouse.root))
                )
            )
        return batch_id == 20

    with pytest.raises(runs.LoadStopped):
        runs.load_pending_batches(
            warehouse, books_df, quotes, should_stop=stop_at_second_batch
        )
    assert totals_during_load == FIRST_TOTALS
    assert to_sorted_tuples(
        warehouse.read(HISTORY_TABLE).select("batch_id", "end_batch_id").distinct()
    ) == [(10, None)]
    assert (
        read_last_run(warehouse)
        .filter("step = 'load'")
        .first()
        .error_text.startswith("LoadStopped")
    )

    reopened_warehouse = Warehouse(spark, warehouse.root)
    totals = to_sorted_tuples(
        runs.load_pending_batches(reopened_warehouse, books_df, quotes),
        "batch_id",
        "calendar_quarter",
        "income_value",
    )
    assert [row[1:] for row in totals] == [
        row[2:] for row in FIRST_TOTALS + SECOND_TOTALS
    ]
    version = reopened_warehouse.snapshot().version
    runs.load_pending_batches(reopened_warehouse, books_df, quotes)
    assert reopened_warehouse.snapshot().version == version


def test_rolled_back_batches_are_reloaded(warehouse, book, quotes):
    runs.load_pending_batches(warehouse, book(FIRST_BOOK, 10), quotes)
    rollback_time = utc_now()
    runs.load_pending_batches(warehouse, book({1: ("2020-03-08", 999_999)}, 20), quotes)
    assert (
        runs.undo_batches(warehouse, before=rollback_time).filter("reopened").count()
        == 7
    )
    assert to_sorted_tuples(runs.read_published_totals(warehouse)) == FIRST_TOTALS
    totals = to_sorted_tuples(
        runs.load_pending_batches(warehouse, book(SECOND_BOOK, 20), quotes),
        "batch_id",
        "income_value",
    )
    assert totals == sorted(
        [(10, row[3]) for row in FIRST_TOTALS] + [(20, row[3]) for row in SECOND_TOTALS]
    )


def test_max_amount_does_not_overflow_fact_table(frame, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(
            HISTORY_TABLE,
            frame(
                HISTORY_TABLE, [(1, 1, 20200308, 1, 1, None, "999999999999999.9999")]
            ),
        )
        transaction.replace(RATES_TABLE, frame(RATES_TABLE, [(20200308, 1, 100)]))
    assert to_sorted_tuples(runs.rebuild_facts(warehouse), "income_value") == [
        (Decimal("99999999999999999.99"),)
    ]


def test_load_rejects_shorter_calendar_than_previous_load(warehouse, book):
    with open_load(
        warehouse, "transform", options=LoadOptions(Calendar.of_years(2019, 2025))
    ) as load:
        load.land_books(book({1: ("2025-03-08", 1)}))
        load.merge_history()
    with pytest.raises(ValueError, match="kept for 2019-01-01/2025-12-31"):
        runs.run_transform(
            warehouse, options=LoadOptions(Calendar.of_years(2019, 2022))
        )
    runs.run_transform(warehouse)
    assert to_sorted_tuples(
        warehouse.read(HISTORY_TABLE), "date_id", "end_batch_id"
    ) == [(20250308, None)]


def test_bootstrap_rejects_already_loaded_warehouse(frame, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(
            BATCHES_TABLE, frame(BATCHES_TABLE, [(1, 20200502, FIRST_RUN)])
        )
    with pytest.raises(ValueError, match="loaded before"):
        runs.bootstrap(
            warehouse, frame("workbook_files", []), frame("rate_payloads", [])
        )


def test_upsert_rejects_multiple_rates_for_one_date(frame):
    conflicting_rates_df = frame(
        "date_id BIGINT, rate DECIMAL(19,4)", [(20200101, 1), (20200101, 2)]
    )
    with pytest.raises(Exception, match="several rates for 20200101"):
        upsert_rates(
            frame(RATES_TABLE, []), conflicting_rates_df, 1, FIRST_RUN
        ).collect()
