"""Parse the visitor feed: each day's counts are paginated, and a page without items ends the fetch.

Only complete fetches are accepted, because a partial day would look like a low-traffic day.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.keys import pad_district_code
from footfall.functions.numbers import sum_where
from footfall.functions.parsing import empty_as_null, is_count, parse_count, parse_day
from footfall.operators.joins import join_lookup
from footfall.schemas import VISITOR_RECORD
from footfall.sources.envelope import has_empty_items, with_records
from footfall.sources.inputs import read_table
from footfall.storage.scratch import materialize

COMPLETE = "complete"

_DATA = "data"
_CLOSING = "closing"
_UNQUOTED_COUNT_PATTERN = (
    r'"touNum"\s*+:\s*+(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)'
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Classify each logged page with a ``verdict``, and populate ``records`` and ``record_count`` for data pages."""
    # Quote counts sent as JSON numbers; otherwise they are parsed as doubles and lose their exact representation.
    body = F.regexp_replace("body", _UNQUOTED_COUNT_PATTERN, '"touNum":"$1"')
    records = F.col("records")
    is_data = F.col("verdict") == _DATA
    verdict = (
        F.when(F.forall(records, lambda record: is_count(record["touNum"])), _DATA)
        .when(records.isNotNull(), "bad_count")
        .when(has_empty_items(F.col("body")), _CLOSING)
        .otherwise("bad_body")
    )
    classified = with_records(pages, body, VISITOR_RECORD.names).withColumn(
        "verdict", verdict
    )
    return classified.drop("http_status", "body").withColumns(
        {
            "record_count": F.when(is_data, F.size(records)),
            "records": F.when(is_data, records),
        }
    )


def is_valid_page() -> Column:
    """Return whether a parsed page has valid records or is the empty page that ends its fetch."""
    return F.col("verdict").isin(_DATA, _CLOSING)


def resolve_pagination(parsed_pages: DataFrame) -> DataFrame:
    """Return each page's latest version, with its fetch's earliest ``request_date``, ``stop_page`` and ``outcome``.

    ``stop_page`` is the first page, counting from 1, that is not a data page, and ``walked`` flags the pages
    before it. The only candidates are page 1 and the successors of logged pages, so it is found by aggregation
    and no task needs to hold all pages of a fetch.
    """
    earliest_date = F.min("request_date").alias("request_date")
    latest = F.max(
        F.struct("fetched_at", "response_id", "verdict", "record_count")
    ).alias("latest")
    latest_versions = parsed_pages.groupBy("fetch_id", "page_no").agg(
        latest, earliest_date
    )
    latest_pages = latest_versions.select(
        "fetch_id", "page_no", "request_date", "latest.*"
    )
    candidates = latest_pages.selectExpr(
        "fetch_id",
        "request_date",
        "stack(3, page_no, verdict, try_add(page_no, 1), NULL, 1, NULL) AS (stop_page, verdict)",
    )
    is_stop_candidate = (F.col("stop_page") >= 1) & (F.col("verdict") != _DATA)
    verdict = F.col("stop.verdict")
    outcome = F.when(
        verdict == _CLOSING,
        F.when(F.col("stop.stop_page") == 1, "empty_day").otherwise(COMPLETE),
    )
    stop_pages = (
        candidates.groupBy("fetch_id", "stop_page")
        .agg(
            F.coalesce(F.max("verdict"), F.lit("missing_page")).alias("verdict"),
            earliest_date,
        )
        .groupBy("fetch_id")
        .agg(
            F.min(F.when(is_stop_candidate, F.struct("stop_page", "verdict"))).alias(
                "stop"
            ),
            earliest_date,
        )
        .select(
            "fetch_id",
            "request_date",
            "stop.stop_page",
            outcome.otherwise(verdict).alias("outcome"),
        )
    )
    pages = join_lookup(latest_pages.drop("request_date"), stop_pages, "fetch_id")
    return pages.withColumn(
        "walked", F.col("page_no").between(1, F.col("stop_page") - 1)
    )


def get_fetch_outcomes(resolved_pages: DataFrame) -> DataFrame:
    """Return one row per fetch with its outcome, its stop page and the number of records before that page."""
    fetches = resolved_pages.groupBy("fetch_id", "request_date", "outcome", "stop_page")
    return fetches.agg(sum_where(F.col("walked"), "record_count").alias("record_count"))


def filter_accepted_pages(resolved_pages: DataFrame) -> DataFrame:
    """Return the data pages of complete fetches."""
    return resolved_pages.filter(F.col("walked") & (F.col("outcome") == COMPLETE))


def explode_page_records(
    parsed_pages: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode data pages into records in the feed's original format, preceded by ``passthrough_columns``."""
    return parsed_pages.select(*passthrough_columns, F.inline("records"))


def extract_page_visits(
    parsed_pages: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode data pages into raw visitor rows, preceded by ``passthrough_columns``."""
    return explode_page_records(parsed_pages, *passthrough_columns).select(
        *passthrough_columns,
        pad_district_code(empty_as_null("signguCode")).alias("district_code10"),
        empty_as_null("signguNm").alias("district_name"),
        empty_as_null("daywkDivNm").alias("weekday_name"),
        empty_as_null("touDivNm").alias("visitor_type"),
        parse_count("touNum").alias("visitors"),
        parse_day("baseYmd").alias("visit_date"),
    )


def extract_fetched_visits(pages: DataFrame) -> DataFrame:
    """Return the records of all complete fetches as raw visitor rows, with their ``fetch_id``.

    The bodies are parsed once and materialized, so resolving pagination only reads the verdicts.
    """
    parsed_pages = materialize(parse_pages(pages), "pages")
    return extract_page_visits(
        join_lookup(
            parsed_pages,
            filter_accepted_pages(resolve_pagination(parsed_pages)),
            "response_id",
            "left_semi",
        ),
        "fetch_id",
    )


def validate_fetches(pages: DataFrame) -> DataFrame:
    """Return the outcome of every fetch in a page log."""
    return get_fetch_outcomes(
        resolve_pagination(materialize(parse_pages(pages).drop("records"), "verdicts"))
    )


def days_without_visits(requested_days: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the rows of ``requested_days`` whose ``request_date`` has no complete fetch."""
    return requested_days.join(
        outcomes.filter(F.col("outcome") == COMPLETE), "request_date", "left_anti"
    )


def src_visitor_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw visitor rows from the page log in ``data_dir``."""
    return extract_fetched_visits(read_table(spark, data_dir, "visitor_pages"))


def check_visitor_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch from the page log in ``data_dir`` as complete, empty or failed."""
    return validate_fetches(read_table(spark, data_dir, "visitor_pages"))


def check_nonempty_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested days that have no complete fetch in the page log in ``data_dir``."""
    pages = read_table(spark, data_dir, "visitor_pages")
    return days_without_visits(
        pages.select("request_date").distinct(), validate_fetches(pages)
    )
