"""Fetch quotes for rate requests from a feed that returns one date window per call."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from http.client import HTTPException
from typing import NamedTuple
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fxledger.functions.literals import literal
from fxledger.operators.combine import lookup
from fxledger.operators.requests import (
    INVERTED_RANGE_REASON,
    IS_INVERTED_RANGE,
    rate_request_url,
    split_request_windows,
)
from fxledger.sources.rate_xml import QUOTE_COLUMNS, parse_responses
from fxledger.sources.tables import ensure_parallelism
from fxledger.storage.files import schema_ddl
from fxledger.storage.scratch import materialize

WINDOW_KEY = ["currency", "from_date", "to_date"]

# The Bank of Russia's code for the US dollar, and the encoding of its responses.
FEED_CODES = {"USD": "R01235"}
FEED_ENCODING = "windows-1251"

# Takes distinct windows and returns at most one row per window, with the response ``body``.
Feed = Callable[[DataFrame], DataFrame]


class FetchResult(NamedTuple):
    quotes: DataFrame
    failures: DataFrame


def make_recorded_feed(payloads: DataFrame) -> Feed:
    """Create a feed that replays the latest recorded response for each window, matched exactly on the window key."""

    def fetch_responses(windows: DataFrame) -> DataFrame:
        latest_ids = payloads.groupBy(*WINDOW_KEY).agg(
            expr("max(payload_id) AS payload_id")
        )
        bodies = ensure_parallelism(payloads.select("payload_id", "body"), "payload_id")
        return bodies.join(
            latest_ids.join(windows, WINDOW_KEY, "left_semi"), "payload_id"
        ).select(*WINDOW_KEY, "body")

    return fetch_responses


def make_feeds_by_attempt(responses: DataFrame, limit: int = 100) -> dict[int, Feed]:
    """Create one recorded feed per attempt, in order. Raise ``ValueError`` if there are more than ``limit``."""
    attempts = [
        attempt
        for (attempt,) in responses.select("attempt")
        .distinct()
        .orderBy("attempt")
        .take(limit + 1)
    ]
    if len(attempts) > limit:
        raise ValueError(f"more than {limit} attempts are recorded")
    payloads = responses.withColumnRenamed("answer_id", "payload_id")
    return {
        attempt: make_recorded_feed(payloads.filter(f"attempt = {attempt}"))
        for attempt in attempts
    }


def make_http_feed(
    base_url: str,
    currency_codes: Mapping[str, str] = FEED_CODES,
    max_connections: int = 4,
    encoding: str = FEED_ENCODING,
    timeout: float = 60,
    retry_delays: Sequence[float] = (0.5, 2),
    open_url: Callable = urlopen,
) -> Feed:
    """Create a feed that calls a live HTTP service from at most ``max_connections`` tasks.

    ``currency_codes`` maps currencies to the service's codes; unmapped currencies get no response. A failed call
    is retried after each delay in ``retry_delays``, in seconds. If all retries fail, the window's body is null.
    """

    def download(url: str) -> str | None:
        for delay in (0, *retry_delays):
            time.sleep(delay)
            with suppress(OSError, HTTPException, UnicodeError), open_url(
                url, timeout=timeout
            ) as response:
                return response.read().decode(encoding)
        return None

    def download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = pa.array(
                [download(url) for url in batch.column("url").to_pylist()], pa.string()
            )
            yield batch.drop_columns(["url"]).append_column("body", bodies)

    def fetch_responses(windows: DataFrame) -> DataFrame:
        map_args = ", ".join(
            literal(text) for pair in currency_codes.items() for text in pair
        )
        url_expr = rate_request_url(
            base_url, code=f"try_element_at(map({map_args}), currency)"
        )
        calls = windows.selectExpr(*WINDOW_KEY, f"{url_expr} AS url").filter(
            "url IS NOT NULL"
        )
        return calls.repartition(max_connections, "url").mapInArrow(
            download_batches, f"{schema_ddl(calls, WINDOW_KEY)}, body STRING"
        )

    return fetch_responses


def fetch_quotes(ranges: DataFrame, feed: Feed) -> FetchResult:
    """Return all quotes for each normalized request, or the ``reason`` the entire request failed.

    Windows are deduplicated across requests, so each is fetched and parsed once. Responses are materialized so
    that losing an executor later does not trigger another feed call.
    """
    windows = split_request_windows(ranges)
    responses = materialize(
        parse_responses(feed(windows.select(*WINDOW_KEY).distinct())).drop("body")
    )
    window_statuses = responses.selectExpr(
        *WINDOW_KEY, "reason", "reason IS NULL AS answered"
    )
    fetch_failures = (
        lookup(windows, window_statuses, WINDOW_KEY, "left")
        .filter("answered IS NOT TRUE")
        .groupBy("request_id", "currency")
        .agg(expr("min_by(coalesce(reason, 'no_answer'), window_no) AS reason"))
    )
    inverted_ranges = ranges.filter(IS_INVERTED_RANGE).selectExpr(
        "request_id", "currency", f"'{INVERTED_RANGE_REASON}' AS reason"
    )
    failures = materialize(fetch_failures.unionByName(inverted_ranges))
    quotes = (
        lookup(windows.join(failures, "request_id", "left_anti"), responses, WINDOW_KEY)
        .selectExpr("request_id", "currency", "inline(quotes)")
        .select("request_id", "currency", *QUOTE_COLUMNS)
    )
    return FetchResult(quotes, failures)
