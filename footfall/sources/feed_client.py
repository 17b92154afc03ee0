"""HTTP client that sends a DataFrame of feed requests from the executors.

Response bodies are returned as raw text for Spark to parse. A retried task resends its requests, which is
safe because they are read-only, but materialize the responses before using them more than once.
"""

import hashlib
import json
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlencode
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import on_days
from footfall.operators.calendar import collect_distinct_days
from footfall.operators.joins import join_lookup
from footfall.operators.rows import union_by_name
from footfall.sources.feed_requests import PAGE_PARAMETER
from footfall.sources.forecast_feed import FIRST_ERROR_STATUS
from footfall.storage.scratch import Materializer

# Pickle this module by value so that the executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, float], tuple[int, str]]

_KEY_PARAMETER = "serviceKey"
_RETRYABLE_STATUSES = (408, 429)
_MAX_BATCH_CHARS = 8_000_000
_MIN_PAGES_PER_ROUND = 4
_RESPONSE_DDL = (
    "request_date date, course_id long, page_no int, fetched_at timestamp_ntz, http_status int, body string, "
    "records_digest string, is_final boolean"
)
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "request_date": pa.date32(),
        "course_id": pa.int64(),
        "page_no": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "records_digest": pa.string(),
        "is_final": pa.bool_(),
    }
)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body. HTTP error statuses are returned, not raised."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class FeedService:
    """Endpoint and client settings for a feed. ``connections`` is the number of concurrent requests."""

    url: str
    access_key: str = field(repr=False)
    timeout_seconds: float = 30
    attempts: int = 3
    backoff_seconds: float = 2
    connections: int = 8
    time_zone: str = "Asia/Seoul"
    transport: Transport = http_get


def send_requests(requests: DataFrame, service: FeedService) -> DataFrame:
    """Send the requests and return one row per attempt, with null status and body if there was no response.

    The ``page_no`` column is optional and defaults to 1.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        request_rows = (
            {"page_no": 1, **request}
            for batch in batches
            for request in batch.to_pylist()
        )
        return _to_record_batches(
            response
            for request in request_rows
            for response in _request_with_retries(request, service)
        )

    partitioned = requests.repartition(service.connections).sortWithinPartitions(
        "request_date", "course_id"
    )
    return partitioned.mapInArrow(send_partition, _RESPONSE_DDL)


def fetch_all_pages(
    requests: DataFrame, service: FeedService, materialize: Materializer
) -> DataFrame:
    """Paginate each day's request and return all attempts up to and including the first page without records.

    Pages are fetched in rounds of increasing size, spread across all connections. There is no page limit, but
    a day is abandoned, and so left incomplete, if every page in a round returns the same records.
    """
    pending = materialize(requests)
    round_results = []
    first_page = 1
    while True:
        last_page = (
            first_page
            + max(_MIN_PAGES_PER_ROUND, service.connections, first_page // 4)
            - 1
        )
        page_requests = pending.withColumn(
            "page_no", F.explode(F.sequence(F.lit(first_page), F.lit(last_page)))
        )
        responses = materialize(send_requests(page_requests, service))
        final_attempts_by_day = responses.filter("is_final").groupBy("request_date")
        outcomes = final_attempts_by_day.agg(
            F.min(F.when(F.isnull("records_digest"), F.col("page_no"))).alias(
                "closing_page"
            ),
            (F.min("records_digest") != F.max("records_digest")).alias("advances"),
        )
        round_results.append(
            join_lookup(responses, outcomes, "request_date").filter(
                "page_no <= coalesce(closing_page, page_no)"
            )
        )
        pending_days = collect_distinct_days(
            outcomes.filter("closing_page IS NULL AND advances"), "request_date"
        )
        if not pending_days:
            return union_by_name(*round_results)
        pending = pending.filter(on_days("request_date", pending_days))
        first_page = last_page + 1


def _request_with_retries(request: dict, service: FeedService) -> Iterator[dict]:
    parameters = {
        _KEY_PARAMETER: service.access_key,
        **dict(parse_qsl(request["query_string"])),
    }
    url = (
        f"{service.url}?{urlencode({**parameters, PAGE_PARAMETER: request['page_no']})}"
    )
    for attempt in range(service.attempts):
        if attempt:
            time.sleep(service.backoff_seconds * (2**attempt - 1))
        status, body = _send_request(url, service)
        items = _extract_items(body)
        # Digests detect stalled pagination. Course responses are a single page, so they don't need one.
        records = (
            items.get("item")
            if isinstance(items, dict) and request.get("course_id") is None
            else None
        )
        is_final = attempt == service.attempts - 1 or not _should_retry(status, items)
        yield {
            **request,
            "fetched_at": datetime.now(ZoneInfo(service.time_zone)).replace(
                tzinfo=None
            ),
            "http_status": status,
            "body": body,
            "records_digest": (
                hashlib.sha256(json.dumps(records).encode()).hexdigest()
                if records
                else None
            ),
            "is_final": is_final,
        }
        if is_final:
            return


def _send_request(url: str, service: FeedService) -> tuple[int | None, str | None]:
    try:
        return service.transport(url, service.timeout_seconds)
    except (OSError, HTTPException):
        # Discard the error message: it may include the URL, which contains the access key.
        return None, None


def _extract_items(body: str | None) -> object | None:
    try:
        return json.loads(body)["response"]["body"]["items"]
    except (ValueError, TypeError, KeyError):
        return None


def _should_retry(status: int | None, items: object | None) -> bool:
    if status is None or status >= 500 or status in _RETRYABLE_STATUSES:
        return True
    return status < FIRST_ERROR_STATUS and items is None


def _to_record_batches(responses: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_chars = [], 0
    for response in responses:
        batch.append(response)
        batch_chars += len(response["query_string"]) + len(response["body"] or "")
        if batch_chars >= _MAX_BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(batch, _RESPONSE_ARROW_SCHEMA)
            batch, batch_chars = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _RESPONSE_ARROW_SCHEMA)
