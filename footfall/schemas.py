"""Explicit schemas for the tables that the library reads and writes.

Timestamps are local time without a time zone, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by ``columns``, all nullable."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Lookup tables

PROVINCES = schema(province_code=TEXT, province_name=TEXT)
DISTRICTS = schema(district_code=TEXT, province_name=TEXT, district_name=TEXT)
SPOTS = schema(
    spot_id=LONG,
    course_id=LONG,
    theme_class=TEXT,
    district_code=TEXT,
    spot_name=TEXT,
    longitude=DOUBLE,
    latitude=DOUBLE,
    stop_order=INT,
    travel_minutes=INT,
    indoor_flag=TEXT,
    theme=TEXT,
)

# Raw tables

READINGS = schema(
    temperature=DOUBLE, wind_speed=DOUBLE, sky_code=INT, humidity=INT, precip_prob=INT
)
MEASURES = tuple(READINGS.names)

FORECAST = schema(
    schema(
        forecast_ts=TIMESTAMP,
        theme=TEXT,
        course_area_id=TEXT,
        spot_name=TEXT,
        spot_area_name=TEXT,
    ),
    READINGS,
)
RAW_WEATHER = schema(FORECAST, run_date=DATE)
RAW_VISITS = schema(
    district_code10=TEXT,
    district_name=TEXT,
    weekday_name=TEXT,
    visitor_type=TEXT,
    visitors=LONG,
    visit_date=DATE,
)
LANDED_WEATHER = schema(RAW_WEATHER, loaded_at=TIMESTAMP)
LANDED_VISITS = schema(RAW_VISITS, loaded_at=TIMESTAMP)

# Source data from the feeds and history files

HISTORY_LINES = schema(file_id=LONG, line_no=LONG, line_text=TEXT)
_RESPONSE_FIELDS = schema(fetched_at=TIMESTAMP, http_status=INT, body=TEXT)
VISITOR_PAGES = schema(
    schema(response_id=LONG, fetch_id=LONG, request_date=DATE, page_no=INT),
    _RESPONSE_FIELDS,
)
FORECAST_RESPONSES = schema(
    schema(response_id=LONG, run_date=DATE, course_id=LONG), _RESPONSE_FIELDS
)

# The fields retained from a visitor record, using the feed's field names.
VISITOR_RECORD = schema(
    signguCode=TEXT,
    signguNm=TEXT,
    daywkDivNm=TEXT,
    touDivNm=TEXT,
    touNum=TEXT,
    baseYmd=TEXT,
)
PARSED_PAGES = schema(
    schema(
        response_id=LONG,
        fetch_id=LONG,
        request_date=DATE,
        page_no=INT,
        fetched_at=TIMESTAMP,
    ),
    verdict=TEXT,
    record_count=INT,
    records=ArrayType(VISITOR_RECORD),
)
COURSE_FORECASTS = schema(
    schema(run_date=DATE, course_id=LONG, response_id=LONG, fetched_at=TIMESTAMP),
    FORECAST,
)

# Fetch outcomes and records rejected during ingestion

FETCH_OUTCOMES = schema(
    fetch_id=LONG, request_date=DATE, outcome=TEXT, stop_page=INT, record_count=LONG
)
REJECTED_RESPONSES = schema(FORECAST_RESPONSES, outcome=TEXT)
REJECTED_LINES = schema(
    file=TEXT, line_no=LONG, line_text=TEXT, field_count=INT, problem=TEXT
)

# Derived tables

SPOT_DIM = schema(schema(spot_name=TEXT, theme=TEXT), DISTRICTS, province_code=TEXT)
FACT = schema(
    schema(visit_date=DATE, forecast_hour=INT, spot_name=TEXT),
    READINGS,
    weekday_name=TEXT,
    visitors=LONG,
    visitor_type=TEXT,
)
_DISTRICT_HOUR = schema(DISTRICTS, visit_date=DATE, season=TEXT, forecast_hour=INT)
_MEAN_READINGS = schema(**dict.fromkeys(MEASURES, DOUBLE))
BY_VISITOR_TYPE = schema(
    _DISTRICT_HOUR,
    schema(visitor_type=TEXT, weekday_name=TEXT, province_code=TEXT, visitors=DOUBLE),
    _MEAN_READINGS,
)
DISTRICT_TOTAL = schema(
    _DISTRICT_HOUR,
    schema(weekday_name=TEXT, province_code=TEXT, total_visitors=DOUBLE),
    _MEAN_READINGS,
)
DISTRICT_DAILY = schema(
    schema(district_code=TEXT, visit_date=DATE, province_name=TEXT, district_name=TEXT),
    schema(province_code=TEXT, season=TEXT, visitors=DOUBLE),
    _MEAN_READINGS,
)
CURRENT_COUNTS = schema(
    district_code=TEXT,
    visit_date=DATE,
    visitor_type=TEXT,
    visitors=LONG,
    previous_visitors=LONG,
    merge_action=TEXT,
)

CLEAN_DAYS = schema(
    province_name=TEXT,
    district_name=TEXT,
    visit_date=DATE,
    visitors=DOUBLE,
    spot_count=LONG,
    **dict.fromkeys(MEASURES, DOUBLE),
)
INVALID_FORECASTS = schema(RAW_WEATHER, reason=TEXT)
INVALID_VISITS = schema(RAW_VISITS, reason=TEXT)

VISITOR_MODEL = schema(
    district_code=TEXT,
    usual_visitors=DOUBLE,
    level=DOUBLE,
    usual_weather=ArrayType(DOUBLE),
    weights=ArrayType(DOUBLE),
    habits=MapType(TEXT, DOUBLE),
)
CROWD_OUTLOOK = schema(
    district_code=TEXT,
    visit_date=DATE,
    temperature=DOUBLE,
    precip_prob=DOUBLE,
    usual_visitors=DOUBLE,
    predicted_visitors=DOUBLE,
)
