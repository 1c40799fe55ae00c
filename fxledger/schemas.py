"""Explicit schemas for the bookkeeping tables. No schema inference is used."""

# Columns a trader enters for each receipt.
BOOK_COLUMNS = (
    "income_date",
    "income_usd",
    "exchange_date",
    "exchange_value",
    "exchange_rate",
)
DATE_COLUMNS = ("income_date", "exchange_date")

# A lot is a receipt, keyed by ledger, date and position within that date.
LOT_KEY = ("ledger_id", "date_id", "lot_order")
LOT_VALUE_COLUMNS = (
    "income_usd",
    "exchange_date_id",
    "exchange_value",
    "exchange_rate",
)

SCHEMAS = {
    # Receipts as submitted, one full book snapshot per ledger and batch. The exchange columns describe a sale.
    "income_book": (
        "row_id BIGINT, ledger_id BIGINT, batch_id BIGINT, income_date TIMESTAMP_NTZ, "
        "income_usd DECIMAL(19,4), exchange_date TIMESTAMP_NTZ, exchange_value DECIMAL(19,4), "
        "exchange_rate DECIMAL(19,4)"
    ),
    # Full version history of each lot (SCD Type 2). Date IDs use the yyyyMMdd format.
    "income_history": (
        "version_id BIGINT, ledger_id BIGINT, date_id BIGINT, lot_order INT, batch_id BIGINT, "
        "end_batch_id BIGINT, income_usd DECIMAL(19,4), exchange_date_id BIGINT, "
        "exchange_value DECIMAL(19,4), exchange_rate DECIMAL(19,4), created_at TIMESTAMP_NTZ, "
        "changed_at TIMESTAMP_NTZ"
    ),
    # Excel uploads, numbered in order of arrival.
    "workbook_files": (
        "file_id BIGINT, ledger_id BIGINT, file_name STRING, saved_at TIMESTAMP_NTZ, content BINARY"
    ),
    # Books submitted as unvalidated text, one sheet per book.
    "sheet_rows": (
        "sheet_id BIGINT, row_no INT, ledger_id BIGINT, income_date STRING, income_usd STRING, "
        "exchange_date STRING, exchange_value STRING, exchange_rate STRING, note STRING"
    ),
    # Requests for a currency's rates over a date range.
    "rate_requests": (
        "request_id BIGINT, currency STRING, from_at TIMESTAMP_NTZ, to_at TIMESTAMP_NTZ, "
        "requested_at TIMESTAMP_NTZ"
    ),
    # Raw XML responses from the rate feed for each date window.
    "rate_payloads": (
        "payload_id BIGINT, currency STRING, from_date DATE, to_date DATE, fetched_at TIMESTAMP_NTZ, "
        "body STRING"
    ),
    # Ruble rates by currency and quote date, with one row each time the quote was fetched.
    "rate_quotes": (
        "currency STRING, quote_date DATE, nominal INT, rate DECIMAL(19,4), fetched_at TIMESTAMP_NTZ"
    ),
    # The effective USD rate for each day.
    "daily_rates": "date_id BIGINT, batch_id BIGINT, rate DECIMAL(19,4), created_at TIMESTAMP_NTZ",
    # One row per load.
    "load_batches": "batch_id BIGINT, date_id BIGINT, created_at TIMESTAMP_NTZ",
    # Trader ledgers; parent_id references the managing ledger.
    "ledgers": "ledger_id BIGINT, parent_id BIGINT, title STRING",
    # Pending requests to report on, delete, move or merge ledgers.
    "move_requests": (
        "request_id BIGINT, operation INT, old_ledger_id BIGINT, new_ledger_id BIGINT, key_list STRING"
    ),
    # One row per load step invocation; main_id references the run's root invocation.
    "run_log": (
        "log_id BIGINT, main_id BIGINT, parent_id BIGINT, ledger_id BIGINT, started_at TIMESTAMP_NTZ, "
        "ended_at TIMESTAMP_NTZ, duration_ms BIGINT, row_count BIGINT, step STRING, params STRING, "
        "info STRING, error_text STRING"
    ),
    # Rate feed responses for each successive load attempt.
    "feed_answers": "answer_id BIGINT, attempt INT, currency STRING, from_date DATE, to_date DATE, body STRING",
    # The tax regime selected by each ledger, effective starting in from_year.
    "tax_regimes": "choice_id BIGINT, ledger_id BIGINT, from_year INT, regime STRING",
    # Marginal tax rates, as fractions, applied to the annual tax base above from_value rubles.
    "tax_brackets": "bracket_id BIGINT, regime STRING, tax_year INT, from_value DECIMAL(19,4), rate DECIMAL(19,4)",
    # Expenses claimed and tax paid, in rubles.
    "tax_entries": (
        "entry_id BIGINT, ledger_id BIGINT, tax_year INT, kind STRING, amount DECIMAL(19,4), booked_on DATE"
    ),
}

# Ruble amounts use higher precision than USD amounts so that one outlier cannot overflow and fail the entire load.
FACT_SCHEMA = (
    "fact_id BIGINT, version_id BIGINT, kind STRING, ledger_id BIGINT, date_id BIGINT, batch_id BIGINT, "
    "income_value DECIMAL(29,4), created_at TIMESTAMP_NTZ, calendar_year INT"
)
