"""Tests for workbook and rate feed ingestion. All files and responses, including corrupt ones, are synthetic."""

import io
import os
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.errors import AnalysisException

from fxledger.plans.intake.landing import (
    SHEET_QUARANTINE_TABLE,
    WORKBOOK_QUARANTINE_TABLE,
    load_sheets,
    load_workbooks,
)
from fxledger.plans.rates.landing import (
    FILE_QUOTES_TABLE,
    PAYLOAD_QUARANTINE_TABLE,
    load_rate_folder,
    process_rate_requests,
)
from fxledger.plans.strays import INVALID_FILES_TABLE
from fxledger.sources.rate_feed import make_http_feed, make_recorded_feed
from fxledger.sources.rate_xml import parse_responses
from fxledger.sources.workbooks import (
    read_income_workbooks,
    workbook_rows,
    validate_workbooks,
)
from fxledger.storage.audit import read_last_run
from tests.support.feed import build_response, record
from tests.support.rows import to_sorted_tuples
from tests.support.workbooks import (
    HEADER,
    RawCell,
    build_workbook,
    build_workbook_parts,
    zip_parts,
)

QUOTE_RECORD = record("03.03.2020", "66,1001")


def uploads(frame, *files):
    rows = [
        (file_id, ledger_id, "book.xlsx", "2022-01-01", content)
        for file_id, ledger_id, content in files
    ]
    return frame("workbook_files", rows)


def test_columns_are_resolved_by_header(frame):
    header = [
        "Note",
        " EXCHANGERATE ",
        "exchangevalue",
        "ExchangeDate",
        "IncomeUsd",
        "Date",
    ]
    rich_text = RawCell(
        ' t="inlineStr"><is><r><t>12</t></r><r><t>.5</t></r><rPh><t>9</t></rPh></is>'
    )
    formula = RawCell(' t="str"><f>A1</f><v>2020-03-11</v>')
    content = build_workbook(
        [["only a note"], None, ["x", 71.5, rich_text, formula, 1000, 43898.5]],
        header=header,
    )
    rows_df = workbook_rows(uploads(frame, (1, 1, content))).filter(
        "row_no IS NOT NULL"
    )
    assert to_sorted_tuples(
        rows_df,
        "row_no",
        "income_date",
        "income_usd",
        "exchange_date",
        "exchange_value",
        "exchange_rate",
    ) == [
        (
            4,
            datetime(2020, 3, 8, 12),
            1000,
            datetime(2020, 3, 11),
            Decimal("12.5"),
            Decimal("71.5"),
        )
    ]


def test_workbook_validation_reports_each_failure_type(frame):
    large_parts = build_workbook_parts([[43898, 1]] * 12_000)
    truncated_parts = {
        **large_parts,
        "xl/worksheets/sheet2.xml": large_parts["xl/worksheets/sheet2.xml"][:-40],
    }
    expected_by_content = {
        zip_parts(large_parts): ("accepted", 12_000, 0),
        build_workbook([]): ("accepted", 0, 0),
        build_workbook([["soon", "1,5"], [43898]]): ("bad_cell", 2, 2),
        build_workbook([HEADER], header=None): ("no_header", None, None),
        build_workbook([], sheet="Лист1"): ("no_sheet", None, None),
        zip_parts(truncated_parts): ("unreadable", None, None),
        zip_parts({"readme.txt": ""}): ("unreadable", None, None),
        b"Date;IncomeUsd": ("unreadable", None, None),
    }
    files_df = uploads(
        frame,
        *[(file_id, 1, content) for file_id, content in enumerate(expected_by_content)],
    )
    actual = to_sorted_tuples(
        validate_workbooks(workbook_rows(files_df)),
        "file_id",
        "status",
        "row_count",
        "bad_cells",
    )
    assert [row[1:] for row in actual] == list(expected_by_content.values())


def test_upload_replaces_only_the_book_of_its_own_ledger(frame, warehouse):
    load_workbooks(
        warehouse,
        uploads(
            frame, *[(key, key, build_workbook([[None, key]])) for key in (1, 2, 3, 4)]
        ),
    )
    empty_workbook = build_workbook([])
    new_uploads_df = uploads(
        frame,
        (5, 1, build_workbook([[None, 50]])),
        (6, 2, b"broken"),
        (7, 3, empty_workbook),
        (0, 4, empty_workbook),
    )
    assert to_sorted_tuples(
        load_workbooks(warehouse, new_uploads_df), "ledger_id", "income_usd"
    ) == [(1, 50), (2, 2), (4, 4)]
    assert to_sorted_tuples(warehouse.read(WORKBOOK_QUARANTINE_TABLE)) == [
        (6, 2, "unreadable")
    ]
    assert to_sorted_tuples(read_last_run(warehouse), "step", "row_count") == [
        ("load_workbooks", 1)
    ]


def test_workbooks_load_from_folder(warehouse, tmp_path):
    (tmp_path / "uploads" / "17").mkdir(parents=True)
    (tmp_path / "uploads" / "17" / "3-доходы.xlsx").write_bytes(
        build_workbook([[None, 8]], sheet="Income")
    )
    (tmp_path / "uploads" / "17" / "~$3.xlsx").write_bytes(b"lock file")
    loaded_df = load_workbooks(warehouse, str(tmp_path / "uploads"), sheet="Income")
    assert warehouse.read(INVALID_FILES_TABLE).first().path.endswith("/17/~$3.xlsx")
    assert to_sorted_tuples(
        loaded_df, "ledger_id", "file_id", "row_no", "income_usd"
    ) == [(17, 3, 2, 8)]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_workbooks(warehouse, str(tmp_path / "nowhere"))


def test_explicit_ledger_id_allows_any_file_name(spark, tmp_path):
    path = tmp_path / "my income.xlsx"
    path.write_bytes(build_workbook([]))
    os.utime(path, (0, 86_400))
    files_df = read_income_workbooks(spark, str(path), ledger_id=9)
    assert to_sorted_tuples(files_df, "ledger_id", "file_id", "saved_at") == [
        (9, 86_400_000, datetime(1970, 1, 2))
    ]


def test_rejected_sheet_is_quarantined_with_raw_rows(frame, warehouse):
    rows = [
        (1, 2, 7, "2020-01-01", " 5 "),
        (2, 2, 8, "2020-01-01", " 5 "),
        (2, 3, 8, None, "5,5"),
    ]
    assert to_sorted_tuples(
        load_sheets(warehouse, frame("sheet_rows", rows)), "sheet_id", "income_usd"
    ) == [(1, 5)]
    quarantined_df = warehouse.read(SHEET_QUARANTINE_TABLE)
    assert to_sorted_tuples(quarantined_df, "sheet_id", "row_no", "income_usd") == [
        (2, 2, " 5 "),
        (2, 3, "5,5"),
    ]


def test_only_well_formed_xml_is_accepted(frame):
    expected_by_body = {
        f"<Rates>{QUOTE_RECORD}<Other/>{QUOTE_RECORD}</Rates >\n<!-- done -->": (
            None,
            2,
        ),
        f"\ufeff<?xml version='1.0' encoding='windows-1251'?><!-- <b> --><a><a/>{QUOTE_RECORD}</a>": (
            None,
            1,
        ),
        "<!DOCTYPE html><html><body>No data</body></html>": (None, 0),
        "<ValCurs name='a > b' />": (None, 0),
        "<a><Record><Value>\n <![CDATA[1,5]]>\t</Value></Record></a>": (None, 1),
        build_response(*[QUOTE_RECORD] * 20_000): (None, 20_000),
        f"<V><G>{QUOTE_RECORD}</G></V>": (None, 1),
        f"<V>{QUOTE_RECORD}<Records><G><Record/>{QUOTE_RECORD}</G></Records><!-- {QUOTE_RECORD} --><![CDATA[{QUOTE_RECORD}]]></V>": (
            None,
            3,
        ),
        f"<V><G>{QUOTE_RECORD}</V>": ("malformed", None),
        f"<V><Record>{QUOTE_RECORD}</Record></V>": ("malformed", None),
        None: ("no_body", None),
        "": ("malformed", None),
        f"<a>{QUOTE_RECORD}": ("malformed", None),
        f"<a>{QUOTE_RECORD}</a>junk": ("malformed", None),
        f"<a>{QUOTE_RECORD}</a><a>{QUOTE_RECORD}</a>": ("malformed", None),
        f"<a/><a>{QUOTE_RECORD}</a>": ("malformed", None),
        "<a/>junk/>": ("malformed", None),
        f"<a>{QUOTE_RECORD}&nbsp;</a>": ("malformed", None),
        build_response(QUOTE_RECORD, record("03.03.2020", "1", 2**31)): (
            "bad_field",
            None,
        ),
    }
    parsed_df = parse_responses(
        frame("n INT, body STRING", list(enumerate(expected_by_body)))
    )
    actual = to_sorted_tuples(parsed_df.selectExpr("n", "reason", "array_size(quotes)"))
    assert [row[1:] for row in actual] == list(expected_by_body.values())


def test_rate_folder_load_is_idempotent(warehouse, tmp_path):
    valid_bodies = [
        build_response(QUOTE_RECORD, record("01.03.2020", "1"), "<Record/>"),
        build_response(),
    ]
    bodies = [
        *valid_bodies,
        "",
        build_response(QUOTE_RECORD)[:-2],
        build_response(record("", "?")),
    ]
    folder = tmp_path / "landing курсы"
    folder.mkdir()
    (folder / "notes.txt").write_text("a stray file")
    for payload_id, body in enumerate(bodies):
        (folder / f"{payload_id}.xml").write_text(body)
    for _ in range(2):
        assert to_sorted_tuples(load_rate_folder(warehouse, str(folder))) == [
            (0, "loaded", 3, date(2020, 3, 1), date(2020, 3, 3), Decimal("67.1001")),
            (1, "loaded", 0, None, None, None),
            (2, "malformed", None, None, None, None),
            (3, "malformed", None, None, None, None),
            (4, "bad_field", None, None, None, None),
        ]
    assert to_sorted_tuples(
        warehouse.read(FILE_QUOTES_TABLE), "payload_id", "record_no"
    ) == [(0, 1), (0, 2), (0, 3)]
    assert (
        to_sorted_tuples(warehouse.read(PAYLOAD_QUARANTINE_TABLE), "payload_id", "body")
        == list(enumerate(bodies))[2:]
    )
    assert warehouse.read(INVALID_FILES_TABLE).count() == 1


def test_failed_requests_are_recorded_and_retried(frame, warehouse):
    requests_df = frame(
        "rate_requests",
        [
            (1, "USD", "2020-01-01", "2020-02-24 18:00:00", "2021-01-01"),
            (2, "USD", None, "2019-01-01", "2020-02-25 09:00:00"),
            (3, "USD", "2020-03-01", "2020-04-01", "2020-02-29"),
        ],
    )
    first_payload = (
        1,
        "USD",
        "2020-01-01",
        "2020-02-24",
        "2021-01-01",
        build_response(QUOTE_RECORD),
    )
    second_payload = (
        2,
        "USD",
        "2020-02-25",
        "2020-02-25",
        "2021-01-01",
        build_response(QUOTE_RECORD),
    )
    quotes_df, failures_df = process_rate_requests(
        warehouse,
        requests_df,
        make_recorded_feed(frame("rate_payloads", [first_payload])),
    )
    assert to_sorted_tuples(quotes_df, "request_id") == [(1,)]
    assert to_sorted_tuples(failures_df, "request_id", "reason") == [
        (2, "no_answer"),
        (3, "start_after_end"),
    ]

    quotes_df, failures_df = process_rate_requests(
        warehouse,
        requests_df,
        make_recorded_feed(frame("rate_payloads", [first_payload, second_payload])),
    )
    assert to_sorted_tuples(quotes_df, "request_id") == [(1,), (2,), (2,)]
    assert to_sorted_tuples(failures_df, "request_id") == [(3,)]


def test_http_feed_requests_each_date_window(frame, warehouse):
    template = build_response(record("{day}", "70,5"), "<Note>курс</Note>")
    attempted_urls = set()

    def fake_open_url(url, timeout):
        if url not in attempted_urls:
            attempted_urls.add(url)
            raise TimeoutError(url)
        query = parse_qs(urlsplit(url).query)
        if query["VAL_NM_RQ"] != ["R01235"] or query["date_req2"] == ["13.01.2019"]:
            raise ConnectionError(url)
        return io.BytesIO(
            template.format(day=query["date_req1"][0]).encode("windows-1251")
        )

    request_rows = [
        (1, "USD", "2020-01-01", "2020-12-31"),
        (2, "EUR", "2020-01-01", "2020-01-02"),
        (3, "USD", "2019-01-13", "2019-01-13"),
    ]
    requests_df = frame(
        "rate_requests", [(*request, "2021-01-01") for request in request_rows]
    )
    quotes_df, failures_df = process_rate_requests(
        warehouse,
        requests_df,
        make_http_feed("https://rates.example/daily", open_url=fake_open_url),
    )
    quote_dates = [
        quote_date for quote_date, in to_sorted_tuples(quotes_df, "quote_date")
    ]
    assert (len(quote_dates), quote_dates[1], quote_dates[-1]) == (
        7,
        date(2020, 2, 25),
        date(2020, 11, 26),
    )
    assert to_sorted_tuples(failures_df, "request_id", "reason") == [
        (2, "no_answer"),
        (3, "no_body"),
    ]
