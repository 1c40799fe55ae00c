"""Exchange rate jobs."""

from pyspark.sql import DataFrame, SparkSession

from fxledger.operators import coverage, rates, requests
from fxledger.operators.calendar import Calendar
from fxledger.plans.calendar.store import resolve_calendar
from fxledger.plans.rates.landing import (
    LANDED_QUOTES_TABLE,
    ingest_payloads,
    land_quotes,
    process_rate_requests,
)
from fxledger.sources.rate_feed import make_recorded_feed
from fxledger.sources.rate_xml import QUOTE_COLUMNS, explode_quotes
from fxledger.sources.tables import read_table, read_tables
from fxledger.storage.warehouse import Warehouse

FEED_URL = "https://rates.example/daily"


def fetch_rate_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch quotes from the recorded feed, returning all quotes or a single failure row for each request.

    Each request is split into windows the feed accepts. The entire request fails if its range is inverted or any
    window has no valid response, because a partial series would be forward-filled with incorrect rates.
    """
    rate_requests, payloads = read_tables(
        spark, data_dir, "rate_requests", "rate_payloads"
    )
    quotes, failures = process_rate_requests(
        Warehouse(spark, output_dir), rate_requests, make_recorded_feed(payloads)
    )
    return quotes.selectExpr(
        "request_id", "currency", "false AS failed", *QUOTE_COLUMNS
    ).unionByName(
        failures.selectExpr("request_id", "currency", "true AS failed"),
        allowMissingColumns=True,
    )


def shred_rate_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse recorded XML responses into typed quotes, quarantining the entire response on any error.

    Returns one row per ``Record`` with its position in the response. Rates are not divided by their nominal.
    """
    payloads = read_table(spark, data_dir, "rate_payloads").select(
        "payload_id", "currency", "body"
    )
    with Warehouse(spark, output_dir).transaction() as transaction:
        responses = ingest_payloads(transaction, payloads)
    return explode_quotes(responses).select(
        "payload_id", "record_no", "currency", *QUOTE_COLUMNS
    )


def plan_request_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_url: str = FEED_URL,
) -> DataFrame:
    """List the feed calls needed for each rate request, and record requests with inverted ranges as rejected.

    Nothing is fetched. Returns one row per call with its start date, end date and URL.
    """
    ranges = requests.normalize_request_ranges(
        read_table(spark, data_dir, "rate_requests")
    )
    with Warehouse(spark, output_dir).transaction() as transaction:
        rejected = ranges.filter(requests.IS_INVERTED_RANGE).selectExpr(
            "*", f"'{requests.INVERTED_RANGE_REASON}' AS reason"
        )
        transaction.replace("rejected_requests", rejected)
    return requests.split_request_windows(ranges).selectExpr(
        "request_id",
        "window_no",
        "from_date",
        "to_date",
        f"{requests.rate_request_url(feed_url)} AS url",
    )


def coalesce_rate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each currency's requests into non-overlapping date ranges so that no day is fetched twice.

    Each range includes the number of requests it covers and the number of feed calls it requires.
    """
    return requests.coalesce_ranges(
        requests.normalize_request_ranges(read_table(spark, data_dir, "rate_requests"))
    )


def income_in_request_ranges(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Count the current lots and sum their USD income within the date range of each USD rate request.

    Useful for prioritizing requests. Both metrics are reported excluding and including the range's end date.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    rate_requests, history = read_tables(
        spark, data_dir, "rate_requests", "income_history"
    )
    return requests.sum_income_in_ranges(
        rate_requests.filter(rates.IS_USD), history, calendar
    )


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days for which the feed returned conflicting rates. Loads exclude these quotes.

    Each day includes its minimum, maximum and most recently fetched rate to support manual review.
    """
    return rates.find_quote_conflicts(read_table(spark, data_dir, "rate_quotes"))


def quote_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the validity interval of each non-conflicting quote, and quarantine the conflicting ones.

    A quote is valid until the day before its currency's next quote. The latest is valid only on its own date.
    """
    with Warehouse(spark, output_dir).transaction() as transaction:
        land_quotes(transaction, read_table(spark, data_dir, "rate_quotes"))
    return rates.build_validity_intervals(transaction.read(LANDED_QUOTES_TABLE))


def forward_fill_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Store a rate for every currency and calendar day, forward-filling quotes over weekends and holidays.

    Each series spans its currency's first to last non-conflicting quote; ``age_days`` is the age of the quote used.
    """
    calendar = calendar or resolve_calendar(spark, output_dir, data_dir)
    with Warehouse(spark, output_dir).transaction() as transaction:
        land_quotes(transaction, read_table(spark, data_dir, "rate_quotes"))
        series = rates.forward_fill(
            transaction.read(LANDED_QUOTES_TABLE), calendar
        ).selectExpr(
            "currency",
            "date_id",
            "rate",
            "quote_date",
            "datediff(day, quote_date) AS age_days",
        )
        transaction.replace("rate_series", series)
    return transaction.read("rate_series")


def reconcile_daily_rates(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """List the days on which the stored USD rate differs from the published rate.

    ``status`` is ``missing`` if no rate is stored, ``unsupported`` if no quote covers it, and ``stale`` otherwise.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return rates.find_rate_mismatches(
        *read_tables(spark, data_dir, "daily_rates", "rate_quotes"), calendar
    )


def book_rate_coverage(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Count the days and lots with no stored rate within each landed book's date range.

    Books with no dated rows are included, with null bounds and zero counts.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return coverage.compute_book_coverage(
        *read_tables(spark, data_dir, "income_book", "daily_rates"), calendar
    )


def missing_rate_islands(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """List the gaps in the stored rates within the date range of each ledger's latest book.

    A gap is a run of consecutive days with no rate between the first and last receipt, with or without income.
    """
    calendar = calendar or resolve_calendar(spark, data_dir)
    return coverage.find_ledger_rate_gaps(
        *read_tables(spark, data_dir, "income_book", "daily_rates"), calendar
    )


def plan_rate_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Store the months whose rates must be fetched before each ledger's receipts and sales can be priced.

    Consecutive months are merged into one period; ``end_date_id`` is exclusive.
    """
    calendar = calendar or resolve_calendar(spark, output_dir, data_dir)
    books, daily_rates = read_tables(spark, data_dir, "income_book", "daily_rates")
    with Warehouse(spark, output_dir).transaction() as transaction:
        periods = coverage.find_ledger_gap_periods(
            books, daily_rates, calendar, cover_exchange_dates=True
        )
        transaction.replace("ledger_rate_periods", periods)
    return transaction.read("ledger_rate_periods")
