"""Parse the forecast feed: one JSON response per course and run, with an item for each stop and time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.parsing import parse_decimal, parse_int, parse_minute
from footfall.operators.rows import get_latest_per_key
from footfall.sources.envelope import is_valid_json, with_records
from footfall.sources.inputs import read_table

USABLE = "usable"
FIRST_ERROR_STATUS = 400
COURSE_RUN_KEY = ["run_date", "course_id"]
RESPONSE_ORDER = ["fetched_at", "response_id"]

# Maps each forecast column to its source field in a response item.
ITEM_FIELDS = {
    "forecast_ts": "tm",
    "theme": "thema",
    "course_area_id": "courseAreaId",
    "spot_name": "spotName",
    "spot_area_name": "spotAreaName",
    "temperature": "th3",
    "wind_speed": "ws",
    "sky_code": "sky",
    "humidity": "rhm",
    "precip_prob": "pop",
}

_PARSERS = {
    schemas.TIMESTAMP: parse_minute,
    schemas.DOUBLE: parse_decimal,
    schemas.INT: parse_int,
}


def parse_item_field(item: Column, name: str) -> Column:
    """Parse the forecast column ``name`` from an item, returning null if it is missing or invalid."""
    raw_value = item[ITEM_FIELDS[name]]
    parser = _PARSERS.get(schemas.FORECAST[name].dataType)
    return parser(raw_value) if parser else raw_value


def filter_usable_responses(responses: DataFrame) -> DataFrame:
    """Return the successful responses that contain items, with the items parsed into ``records``."""
    successful = responses.filter(F.col("http_status") < FIRST_ERROR_STATUS)
    return (
        with_records(successful, F.col("body"), ITEM_FIELDS.values())
        .filter(F.col("records").isNotNull())
        .drop("body")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``item_count`` and the last item's forecast columns to each response.

    The last item by position represents the course, even if an earlier item has a later timestamp. The body
    is retained only for unusable responses.
    """
    status = F.col("http_status")
    records = F.col("records")
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(records.isNotNull(), USABLE)
        .when(is_valid_json(F.col("body")), "no_items")
        .otherwise("malformed")
    )
    is_usable = F.col("outcome") == USABLE
    classified = with_records(
        responses, F.col("body"), ITEM_FIELDS.values()
    ).withColumn("outcome", outcome)
    summarized = classified.withColumns(
        {
            "body": F.when(~is_usable, F.col("body")),
            "item_count": F.when(is_usable, F.size(records)).otherwise(0),
            "item": F.when(is_usable, F.try_element_at(records, F.lit(-1))),
        }
    )
    return summarized.select(
        *responses.columns, "outcome", "item_count", *_forecast_columns()
    )


def rejected_answers(validated: DataFrame) -> DataFrame:
    """Return the unusable responses as they were logged, with the rejection reason."""
    return validated.filter(F.col("outcome") != USABLE).select(
        *schemas.REJECTED_RESPONSES.names
    )


def select_last_items(validated: DataFrame) -> DataFrame:
    """Return the forecast from each usable response, including retries."""
    return validated.filter(F.col("outcome") == USABLE).select(
        *schemas.COURSE_FORECASTS.names
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched row per course and run. Expects one row per usable response."""
    return get_latest_per_key(responses, COURSE_RUN_KEY, RESPONSE_ORDER)


def explode_forecast_items(responses: DataFrame) -> DataFrame:
    """Explode usable responses into one typed row per item, with a 1-based ``item_no``."""
    items = filter_usable_responses(responses).select(
        "response_id", *COURSE_RUN_KEY, F.posexplode("records").alias("at", "item")
    )
    return items.select(
        "response_id",
        (F.col("at") + 1).alias("item_no"),
        *COURSE_RUN_KEY,
        *_forecast_columns()
    )


def course_forecasts(responses: DataFrame) -> DataFrame:
    """Return one forecast per course and run: the last item of its latest usable response."""
    last_items = filter_usable_responses(responses).select(
        *COURSE_RUN_KEY, *RESPONSE_ORDER, F.element_at("records", -1).alias("item")
    )
    return get_latest_responses(last_items).select(
        *COURSE_RUN_KEY, *_forecast_columns()
    )


def src_weather_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast for each course and run from the response log in ``data_dir``."""
    return course_forecasts(read_table(spark, data_dir, "forecast_responses"))


def json_forecast_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all forecast items from the response log in ``data_dir``."""
    return explode_forecast_items(read_table(spark, data_dir, "forecast_responses"))


def _forecast_columns() -> list[Column]:
    return [parse_item_field(F.col("item"), name).alias(name) for name in ITEM_FIELDS]
