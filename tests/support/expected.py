"""Brute-force reference implementations of jobs that cannot be expressed as a single SQL statement."""

from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from fxledger.definitions import read_sql_definition
from tests.support.feed import parse_response
from tests.support.rows import build_arrow_table, create_duckdb_database, read_rows
from tests.support.workbooks import read_workbook


@cache
def _parse_uploaded_workbooks(folder):
    return [
        (file, *read_workbook(file["content"]))
        for file in read_rows(folder, "workbook_files")
    ]


def _get_latest_books(folder, *sort_columns):
    accepted = [
        (file, rows)
        for file, status, rows, _ in _parse_uploaded_workbooks(folder)
        if status == "accepted"
    ]
    accepted.sort(key=lambda book: [book[0][column] for column in sort_columns])
    return {file["ledger_id"]: (file, rows) for file, rows in accepted}.values()


def _parse_rate_payloads(folder):
    return [
        (payload, parse_response(payload["body"])[1])
        for payload in read_rows(folder, "rate_payloads")
    ]


def workbook_intake_report(folder):
    return [
        (
            file["file_id"],
            file["ledger_id"],
            status,
            None if rows is None else len(rows),
            bad_cell_count,
        )
        for file, status, rows, bad_cell_count in _parse_uploaded_workbooks(folder)
    ]


def load_income_workbooks(folder):
    books = _get_latest_books(folder, "file_id")
    return [
        (file["ledger_id"], file["file_id"], *row)
        for file, rows in books
        for row in rows
    ]


def stream_workbook_intake(folder):
    return [
        (
            file["ledger_id"],
            file["file_id"],
            file["saved_at"],
            len(rows),
            sum(row[2] or 0 for row in rows),
        )
        for file, rows in _get_latest_books(folder, "saved_at", "file_id")
    ]


def shred_rate_payloads(folder):
    return [
        (payload["payload_id"], record_no, payload["currency"], *quote)
        for payload, quotes in _parse_rate_payloads(folder)
        for record_no, quote in enumerate(quotes or [], 1)
    ]


def stream_rate_payloads(folder):
    records = sorted(
        (payload["fetched_at"], payload["payload_id"], rate, payload["currency"], day)
        for payload, quotes in _parse_rate_payloads(folder)
        for day, _, rate in quotes or []
        if day is not None and rate is not None
    )
    latest_quotes = {
        (currency, day): (rate, payload_id, fetched_at)
        for fetched_at, payload_id, rate, currency, day in records
    }
    return [(*key, *quote) for key, quote in latest_quotes.items()]


def fetch_rate_quotes(folder):
    sorted_payloads = sorted(
        _parse_rate_payloads(folder), key=lambda pair: pair[0]["payload_id"]
    )
    feed = {
        (payload["currency"], payload["from_date"], payload["to_date"]): quotes
        for payload, quotes in sorted_payloads
    }
    rows = []
    for request in read_rows(folder, "rate_requests"):
        today = request["requested_at"].date()
        first_day, last_day = date(today.year, 1, 1), today
        if request["from_at"] and request["to_at"]:
            first_day, last_day = request["from_at"].date(), min(
                request["to_at"].date(), today
            )
        window_starts = [
            first_day + timedelta(offset)
            for offset in range(0, (last_day - first_day).days + 1, 55)
        ]
        responses = [
            feed.get((request["currency"], start, min(start + timedelta(54), last_day)))
            for start in window_starts
        ]
        request_key = (request["request_id"], request["currency"])
        if not responses or None in responses:
            rows.append((*request_key, True, None, None, None))
        else:
            rows += [
                (*request_key, False, *quote)
                for quotes in responses
                for quote in quotes
            ]
    return rows


def _get_sql_for_years(name, years=(2019, 2022)):
    """Return the named SQL definition with its calendar set to the given inclusive year range."""
    calendar_sql = read_sql_definition("calendar_days")
    return read_sql_definition(name).replace(
        calendar_sql,
        calendar_sql.replace("2019", str(years[0])).replace("2023", str(years[1] + 1)),
    )


def _merge_latest_books(connection, years=(2019, 2022)):
    """Merge the latest books into the daily_rates and income_history tables."""
    connection.execute(
        f"CREATE OR REPLACE TABLE merged_rates AS {_get_sql_for_years('transform_daily_rates', years)}"
    )
    connection.execute(
        f"CREATE OR REPLACE TABLE merged_history AS {_get_sql_for_years('transform_income_history', years)}"
    )
    connection.execute(
        "CREATE OR REPLACE TABLE daily_rates AS SELECT * EXCLUDE (action) FROM merged_rates"
    )
    connection.execute(
        "CREATE OR REPLACE TABLE income_history AS SELECT * EXCLUDE (is_new) FROM merged_history"
    )
    connection.execute(
        "UPDATE income_history SET version_id = rowid + (SELECT ifnull(max(version_id), 0) + 1 FROM income_history)"
        " WHERE version_id IS NULL"
    )


def _load_from_rate_payloads(connection, folder, years):
    """Load using the first attempt with a valid response for every window; return that attempt and the quarterly totals."""
    periods = connection.sql(
        f"SELECT DISTINCT start_date_id, end_date_id FROM ({_get_sql_for_years('extract_batch', years)})"
    )
    windows = [
        (
            first_day + timedelta(offset),
            min(first_day + timedelta(offset + 54), last_day),
        )
        for first_day, last_day in (
            map(date.fromisoformat, map(str, period)) for period in periods.fetchall()
        )
        for offset in range(0, (last_day - first_day).days + 1, 55)
    ]
    recorded_responses = sorted(
        tuple(row.values()) for row in read_rows(folder, "feed_answers")
    )
    bodies = {tuple(request_key): body for _, *request_key, body in recorded_responses}
    successful_attempt = None
    for attempt in sorted({request_key[0] for request_key in bodies}):
        responses = [
            parse_response(bodies.get((attempt, "USD", *window)))[1]
            for window in windows
        ]
        if None not in responses:
            connection.execute("DROP TABLE rate_quotes")
            quotes = [("USD", *quote) for quotes in responses for quote in quotes]
            connection.from_arrow(build_arrow_table("rate_quotes", quotes)).create(
                "rate_quotes"
            )
            _merge_latest_books(connection, years)
            successful_attempt = attempt
            break
    return successful_attempt, {
        row[:3]: row[3]
        for row in connection.sql(
            _get_sql_for_years("quarter_income", years)
        ).fetchall()
    }


def load_from_rate_feed(folder):
    attempt, totals = _load_from_rate_payloads(
        create_duckdb_database(folder), folder, (2019, 2022)
    )
    return [(*quarter_key, total, attempt) for quarter_key, total in totals.items()]


def open_calendar_years(folder):
    connection = create_duckdb_database(folder)
    _, before = _load_from_rate_payloads(connection, folder, (2019, 2022))
    attempt, after = _load_from_rate_payloads(connection, folder, (2018, 2023))
    return [
        (*quarter_key, before.get(quarter_key), after.get(quarter_key), attempt)
        for quarter_key in {*before, *after}
    ]


def purge_loaded_ledgers(folder):
    connection = create_duckdb_database(folder)
    _merge_latest_books(connection)
    return connection.sql(f"""
        WITH RECURSIVE purged(id) AS (
            SELECT old_ledger_id FROM move_requests WHERE operation = 1 AND old_ledger_id IS NOT NULL
            UNION SELECT ledger_id FROM ledgers JOIN purged ON parent_id = id
        )
        SELECT stage, calendar_year, calendar_quarter, count(DISTINCT ledger_id), count(*), sum(income_value)
        FROM ({read_sql_definition("income_facts")}) JOIN ({read_sql_definition("calendar_days")}) USING (date_id),
             unnest(['loaded', 'purged', 'rerun']) AS stages(stage)
        WHERE stage = 'loaded' OR ledger_id NOT IN (FROM purged)
        GROUP BY ALL
    """).fetchall()


def _build_tax_forms(folder, totals, year):
    def read_sorted_distinct(table):
        return sorted({tuple(row.values()) for row in read_rows(folder, table)})

    regime_rows = sorted(read_sorted_distinct("tax_regimes"), key=lambda row: row[2])
    regimes = {
        ledger_id: regime
        for _, ledger_id, start_year, regime in regime_rows
        if start_year <= year
    }
    brackets = {
        (regime, low): rate
        for _, regime, tax_year, low, rate in read_sorted_distinct("tax_brackets")
        if tax_year == year
    }
    entry_totals, quarterly_income = Counter(), {}
    for _, ledger_id, tax_year, kind, amount, _ in read_sorted_distinct("tax_entries"):
        entry_totals[ledger_id, tax_year, kind] += amount or 0
    for ledger_id, tax_year, quarter, total in totals:
        if tax_year == year:
            quarterly_income.setdefault(ledger_id, [0] * 4)[quarter - 1] = total or 0
    rows = []
    for ledger_id, incomes in quarterly_income.items():
        regime, expenses, paid = (
            regimes.get(ledger_id),
            entry_totals[ledger_id, year, "expense"],
            entry_totals[ledger_id, year, "payment"],
        )
        tax_base = max(sum(incomes) - expenses, 0)
        lower_bounds = sorted(low for name, low in brackets if name == regime)
        bracket_taxes = [
            max(min(tax_base, high) - low, 0) * brackets[regime, low]
            for low, high in zip(lower_bounds, [*lower_bounds[1:], tax_base])
        ]
        tax = (
            sum(
                bracket_tax.quantize(Decimal("0.0001"), ROUND_HALF_UP)
                for bracket_tax in bracket_taxes
            )
            if bracket_taxes
            else None
        )
        due = tax - paid if bracket_taxes else None
        rows.append(
            (
                ledger_id,
                year,
                regime,
                *incomes,
                sum(incomes),
                expenses,
                tax_base,
                tax,
                paid,
                due,
            )
        )
    return rows


def fill_tax_forms(folder):
    return _build_tax_forms(
        folder,
        create_duckdb_database(folder)
        .sql(read_sql_definition("quarter_income"))
        .fetchall(),
        2022,
    )


def declare_year_from_workbooks(folder):
    return _build_tax_forms(folder, bootstrap_warehouse(folder), 2021)


def _totals_after_load(connection, income_book, **tables):
    sorted_rows = sorted(income_book, key=lambda row: row[0])
    tables["income_book"] = [
        (row_id, *row[1:]) for row_id, row in enumerate(sorted_rows)
    ]
    for name, rows in tables.items():
        connection.execute(f"DROP TABLE {name}")
        connection.from_arrow(build_arrow_table(name, rows)).create(name)
    return connection.sql(read_sql_definition("run_warehouse_load")).fetchall()


def _get_workbook_income_rows(folder):
    return [
        (row_no, ledger_id, 1, *cells)
        for ledger_id, _, row_no, *cells in load_income_workbooks(folder)
    ]


def bootstrap_warehouse(folder):
    quotes = [row[2:] for row in shred_rate_payloads(folder)]
    return _totals_after_load(
        create_duckdb_database(folder),
        income_book=_get_workbook_income_rows(folder),
        rate_quotes=quotes,
        income_history=[],
        daily_rates=[],
    )


def onboard_new_ledgers(folder):
    connection = create_duckdb_database(folder)
    workbook_ledger_ids = {
        file["ledger_id"] for file, _ in _get_latest_books(folder, "file_id")
    }
    sheet_rows = [
        (row_no, ledger_id, sheet_id, *cells)
        for sheet_id, row_no, ledger_id, *cells in connection.sql(
            read_sql_definition("conform_income_sheets")
        ).fetchall()
        if ledger_id not in workbook_ledger_ids
    ]
    return _totals_after_load(
        connection, income_book=_get_workbook_income_rows(folder) + sheet_rows
    )


def resume_warehouse_load(folder):
    connection = create_duckdb_database(folder)
    connection.execute("ALTER TABLE income_book RENAME TO all_books")
    rows = []
    for (batch_id,) in connection.sql(
        "SELECT DISTINCT batch_id FROM all_books ORDER BY batch_id"
    ).fetchall():
        connection.execute(
            f"CREATE OR REPLACE TABLE income_book AS FROM all_books WHERE batch_id = {batch_id}"
        )
        _merge_latest_books(connection)
        rows += connection.sql(f"""
            SELECT {batch_id}, calendar_year, calendar_quarter, count(*), sum(income_value)
            FROM ({read_sql_definition("income_facts")}) JOIN ({read_sql_definition("calendar_days")}) USING (date_id)
            GROUP BY calendar_year, calendar_quarter
        """).fetchall()
    return rows


def fill_fact_income(folder):
    return (
        create_duckdb_database(folder)
        .sql(read_sql_definition("income_facts"))
        .fetchall()
    )


def audit_warehouse_load(folder):
    connection = create_duckdb_database(folder)

    def count_rows(query, condition="true"):
        return connection.sql(
            f"SELECT count(*) FROM ({query}) WHERE {condition}"
        ).fetchall()[0][0]

    landed_count = count_rows(read_sql_definition("latest_book_rows"))
    step_counts = {
        "land_books": (
            landed_count,
            landed_count - count_rows(read_sql_definition("latest_book_lots")),
        ),
        "fetch_quotes": (
            count_rows(read_sql_definition("extract_batch"), "rate IS NOT NULL"),
            0,
        ),
        "merge_rates": (
            count_rows(
                read_sql_definition("transform_daily_rates"), "action <> 'kept'"
            ),
            0,
        ),
        "merge_history": (count_rows(read_sql_definition("stage_income_changes")), 0),
    }
    _merge_latest_books(connection)
    fact_counts = Counter(
        fact[1]
        for fact in connection.sql(read_sql_definition("income_facts")).fetchall()
    )
    step_counts["fill_facts"] = (
        fact_counts.total(),
        count_rows("FROM income_history", "end_batch_id IS NULL")
        - fact_counts["income"],
    )
    return [
        ("load", None, None, None, None),
        *[(step, "load", *counts, None) for step, counts in step_counts.items()],
    ]


REFERENCE_IMPLEMENTATIONS = {
    implementation.__name__: implementation
    for implementation in (
        workbook_intake_report,
        load_income_workbooks,
        stream_workbook_intake,
        shred_rate_payloads,
        stream_rate_payloads,
        fetch_rate_quotes,
        bootstrap_warehouse,
        onboard_new_ledgers,
        resume_warehouse_load,
        fill_fact_income,
        audit_warehouse_load,
        load_from_rate_feed,
        open_calendar_years,
        purge_loaded_ledgers,
        fill_tax_forms,
        declare_year_from_workbooks,
    )
}

# Columns whose values are generated by the job and have no expected value to compare against.
NONDETERMINISTIC_COLUMNS = {
    "fill_fact_income": ["fact_id"],
    "audit_warehouse_load": ["params", "started_at", "ended_at"],
}
