"""Parallel reader for the paginated order API.

Requests (``pull_id``, ``page``) and responses are both DataFrame rows, so live and recorded APIs are
interchangeable. Requests run on the executors, so pages are never funneled through a single machine.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol
from zoneinfo import ZoneInfo

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starmart.operators.pages import (
    OnError,
    inspect_pages,
    last_attempts,
    page_cutoff,
    pull_outcomes,
)
from starmart.operators.rows import explode_range
from starmart.runtime import materialize, ship_package
from starmart.sources.exports import read_table
from starmart.sources.store import Store
from starmart.tables import API_RESPONSES, SHOP_TIMEZONE

# Request pages in exponentially growing batches to limit wasted requests when a pull fails early
# or greatly overstates its record count.
_INITIAL_BATCH_SIZE = 1024
_BATCH_GROWTH_FACTOR = 16


class PagedApi(Protocol):
    """Interface for fetching pages from a paginated API."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return responses for the requested (``pull_id``, ``page``) pairs, including the last attempt of each."""


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and decoded body."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True)
class HttpApi:
    """Client for the live API. ``pause`` is the interval in seconds between requests across all connections."""

    address: str
    token: str = field(repr=False)
    pause: float = 1.0
    timeout: float = 30.0
    attempts: int = 3
    connections: int = 8
    get: Callable[[str, float], tuple[int, str]] = field(default=http_get, repr=False)

    def fetch(self, requests: DataFrame) -> DataFrame:
        ship_package(requests.sparkSession)
        partitioned_df = requests.selectExpr("pull_id", "page").repartition(
            self.connections, "pull_id", "page"
        )
        return partitioned_df.sortWithinPartitions("page").mapInPandas(
            self._fetch_partition, API_RESPONSES.schema
        )

    def _fetch_partition(
        self, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        rate_limiter = self.turns(TaskContext.get().partitionId())
        for batch in batches:
            for pull_id, page in batch.itertuples(index=False):
                responses = [
                    (pull_id, page, *response)
                    for response in self.request(page, rate_limiter)
                ]
                yield pd.DataFrame(
                    responses, columns=list(API_RESPONSES.columns)
                ).astype({"status": "Int32"})

    def turns(self, connection_index: int) -> Iterator[None]:
        """Yield when the rate limit allows a request. Connections start staggered and share the limit evenly."""
        next_request_at = time.monotonic() + (connection_index + 1) * self.pause
        while True:
            time.sleep(max(next_request_at - time.monotonic(), 0))
            next_request_at = time.monotonic() + self.connections * self.pause
            yield

    def request(
        self, page: int, turns: Iterator[None]
    ) -> Iterator[tuple[int, datetime, int | None, str | None]]:
        """Request a page, retrying transient failures. Yield each attempt's number, timestamp, status and body."""
        separator = "&" if "?" in self.address else "?"
        url = (
            self.address
            + separator
            + urllib.parse.urlencode({"token": self.token, "page": page})
        )
        for attempt in range(1, self.attempts + 1):
            next(turns)
            try:
                status, body = self.get(url, self.timeout)
            except (OSError, http.client.HTTPException):
                # The error message may contain the URL and its token, so record the failure without it.
                status, body = None, None
            fetched_at = datetime.now(ZoneInfo(SHOP_TIMEZONE)).replace(tzinfo=None)
            yield attempt, fetched_at, status, (
                body if status == 200 else self._without_token(body)
            )
            if status is not None and status not in (408, 429) and status < 500:
                return

    def _without_token(self, error_body: str | None) -> str | None:
        if not error_body or not self.token:
            return error_body
        return error_body.replace(urllib.parse.quote_plus(self.token), "***").replace(
            self.token, "***"
        )


@dataclass(frozen=True)
class RecordedApi:
    """Replays recorded responses without rate limiting. Requests for unrecorded pages return no rows."""

    responses: DataFrame

    def pulls(self) -> DataFrame:
        return self.responses.selectExpr("pull_id").distinct()

    def fetch(self, requests: DataFrame) -> DataFrame:
        return last_attempts(self.responses).join(
            requests, ["pull_id", "page"], "left_semi"
        )


@dataclass(frozen=True)
class ScanResult:
    """The final response to each request in a scan, and the outcome of each pull."""

    pages: DataFrame
    outcomes: DataFrame

    def responses(self) -> DataFrame:
        """Return all final responses, including failures, in the input schema of the bronze load."""
        return self.pages.selectExpr(*API_RESPONSES.columns)

    def accepted(self, on_error: OnError = "raise") -> DataFrame:
        """Return the responses a sequential client would have accepted, with their ``record_count``."""
        return page_cutoff(self.pages, self.outcomes, on_error).selectExpr(
            *API_RESPONSES.columns, "record_count"
        )


def scan_paged_api(
    spark: SparkSession, address: str, token: str = "", pause: float = 1.0
) -> ScanResult:
    """Scan the API at an HTTP ``address``, or replay all pulls recorded at a Parquet path without rate limiting.

    A live scan is a single pull whose ``pull_id`` is its start time in epoch seconds.
    """
    if _is_http_url(address):
        return scan_pulls(
            HttpApi(address, token, pause),
            spark.sql(f"SELECT {int(time.time())}L AS pull_id"),
        )
    recorded_api = RecordedApi(read_table(spark, address, API_RESPONSES))
    return scan_pulls(recorded_api, recorded_api.pulls())


def get_api_responses(
    landing: Store, address: str, token: str = "", pause: float = 1.0
) -> DataFrame:
    """Return the responses for the bronze load, either as recorded or from a new scan of the live API.

    Live scans are saved to ``landing`` so they can be audited and reloaded without calling the API again.
    """
    if _is_http_url(address):
        return landing.replace(
            API_RESPONSES.name,
            scan_paged_api(landing.spark, address, token, pause).responses(),
        )
    return read_table(landing.spark, address, API_RESPONSES)


def scan_pulls(
    api: PagedApi, pulls: DataFrame, first_wave: int = _INITIAL_BATCH_SIZE
) -> ScanResult:
    """Fetch page 1 of every ``pull_id``, then the remaining pages of the pulls that have not failed.

    Each batch is materialized as it is fetched, so downstream actions never repeat the API calls.
    """
    pages = _fetch_batch(api, pulls.selectExpr("pull_id", "1 AS page"))
    pending_pulls = pages.where("fault IS NULL AND expected_pages > 1").selectExpr(
        "pull_id", "expected_pages"
    )
    first_page, last_page = 2, first_wave
    while True:
        page_numbers = explode_range(
            pending_pulls,
            str(first_page),
            f"least(expected_pages, {last_page})",
            "number",
        )
        requests = page_numbers.selectExpr("pull_id", "CAST(number AS int) AS page")
        # The redundant range filter enables predicate pushdown when scanning recorded responses.
        pages = pages.unionByName(
            _fetch_batch(
                api, requests.where(f"page >= {first_page} AND page <= {last_page}")
            )
        )
        outcomes = materialize(pull_outcomes(pages))
        pending_pulls = outcomes.where(
            f"accepted_pages = {last_page} AND expected_pages > {last_page}"
        )
        if pending_pulls.isEmpty():
            return ScanResult(pages, outcomes)
        first_page = last_page + 1
        last_page = last_page * _BATCH_GROWTH_FACTOR


def _fetch_batch(api: PagedApi, requests: DataFrame) -> DataFrame:
    return materialize(inspect_pages(last_attempts(api.fetch(requests))))


def _is_http_url(address: str) -> bool:
    return urllib.parse.urlsplit(address).scheme in ("http", "https")
