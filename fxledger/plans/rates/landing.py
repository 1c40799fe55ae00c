"""Ingest feed responses and quotes into the warehouse, quarantining invalid records."""

from pyspark.sql import DataFrame

from fxledger.functions.money import TOTAL_TYPE, cast_to_total
from fxledger.operators.rates import IS_CONFLICT, QUOTE_KEY, aggregate_daily_quotes
from fxledger.operators.requests import normalize_request_ranges
from fxledger.plans.strays import quarantine_files_without_ids
from fxledger.sources.rate_feed import Feed, FetchResult, fetch_quotes
from fxledger.sources.rate_xml import parse_responses, explode_quotes, read_rate_xml
from fxledger.sources.tables import ensure_parallelism
from fxledger.storage.files import Counts
from fxledger.storage.scratch import materialize, scratch_scope
from fxledger.storage.warehouse import Destination, Transaction, Warehouse

LANDED_QUOTES_TABLE = "landed_quotes"
QUOTE_QUARANTINE_TABLE = "conflicting_quotes"
PAYLOAD_QUARANTINE_TABLE = "rejected_payloads"
FILE_QUOTES_TABLE = "file_quotes"
REQUEST_QUOTES_TABLE = "request_quotes"
FAILED_REQUESTS_TABLE = "failed_requests"


def land_quotes(transaction: Transaction, quotes: DataFrame) -> Counts:
    """Overwrite the landed quotes with one row per currency and day, quarantining days with conflicting rates.

    The quarantine table keeps only the latest conflict for each currency and day.
    """
    daily_quotes = aggregate_daily_quotes(quotes)
    previous_conflicts = (
        None
        if transaction.is_empty(QUOTE_QUARANTINE_TABLE)
        else transaction.read(QUOTE_QUARANTINE_TABLE)
    )
    counts = transaction.split(
        daily_quotes,
        reject_if=IS_CONFLICT,
        accepted=Destination(LANDED_QUOTES_TABLE, [*QUOTE_KEY, "rate"], append=False),
        rejected=Destination(
            QUOTE_QUARANTINE_TABLE, daily_quotes.columns, append=False
        ),
    )
    if previous_conflicts is not None:
        transaction.append_missing(
            QUOTE_QUARANTINE_TABLE, previous_conflicts, QUOTE_KEY
        )
    return counts


def ingest_payloads(transaction: Transaction, payloads: DataFrame) -> DataFrame:
    """Parse feed responses once, quarantine invalid ones, and return all with their ``quotes`` or ``reason``."""
    parsed = parse_responses(ensure_parallelism(payloads, "payload_id"))
    responses = materialize(
        parsed.selectExpr("* EXCEPT (body)", "IF(reason IS NULL, NULL, body) AS body")
    )
    rejected = responses.filter("reason IS NOT NULL").select(
        "payload_id", "reason", "body"
    )
    transaction.append_missing(PAYLOAD_QUARANTINE_TABLE, rejected, ["payload_id"])
    return responses.drop("body")


def load_rate_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Idempotently append quotes from a folder of XML files, and return a summary of each file that has an ID."""
    with warehouse.transaction() as transaction:
        payloads = quarantine_files_without_ids(
            transaction, read_rate_xml(warehouse.spark, folder), ["payload_id"]
        )
        responses = ingest_payloads(transaction, payloads)
        transaction.append_missing(
            FILE_QUOTES_TABLE, explode_quotes(responses), ["payload_id"]
        )
    add_rate_expr = cast_to_total("coalesce(so_far + rate, so_far, rate)")
    return responses.selectExpr(
        "payload_id",
        "coalesce(reason, 'loaded') AS status",
        "bigint(array_size(quotes)) AS record_count",
        "array_min(quotes.quote_date) AS first_date",
        "array_max(quotes.quote_date) AS last_date",
        f"aggregate(quotes.rate, CAST(NULL AS {TOTAL_TYPE}), (so_far, rate) -> {add_rate_expr}) AS rate_sum",
    )


def process_rate_requests(
    warehouse: Warehouse, requests: DataFrame, feed: Feed
) -> FetchResult:
    """Append each request's quotes or record its failure reason, and return both tables.

    Requests whose quotes are already stored are skipped; failed requests are retried.
    """
    with scratch_scope(), warehouse.transaction() as transaction:
        if transaction.has(REQUEST_QUOTES_TABLE):
            requests = requests.join(
                transaction.read(REQUEST_QUOTES_TABLE), "request_id", "left_anti"
            )
        quotes, failures = fetch_quotes(normalize_request_ranges(requests), feed)
        transaction.append(REQUEST_QUOTES_TABLE, quotes)
        not_retried = transaction.read_or_empty(FAILED_REQUESTS_TABLE, failures).join(
            requests, "request_id", "left_anti"
        )
        transaction.replace(FAILED_REQUESTS_TABLE, failures.unionByName(not_retried))
    return FetchResult(
        transaction.read(REQUEST_QUOTES_TABLE), transaction.read(FAILED_REQUESTS_TABLE)
    )
