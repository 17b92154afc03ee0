"""SQL equivalents of the individual pipeline steps, which the tests run on DuckDB."""

from footfall.plans.equivalent_sql import (
    BY_VISITOR_TYPE,
    DISTRICT_TOTAL,
    FACT,
    MEASURE_COLUMNS,
    ROW_KEY,
    SEASON,
    SPOT_DIM,
    pairs,
)
from footfall.schemas import VISITOR_RECORD
from footfall.sources.equivalent_sql import (
    COURSE_FORECASTS,
    FETCHED_VISITS,
    CLASSIFIED_RESPONSES,
    CLASSIFIED_PAGES,
    TYPED_HISTORY,
    VISIT_COLUMNS,
)

# Feeds

_RECORDS = f"""
SELECT fetch_id, page_no, response_id, unnest(records) AS item FROM ({CLASSIFIED_PAGES}) WHERE verdict = 'data'
"""
_RECORD_FIELDS = ", ".join(
    f"json_extract_string(item, '$.{name}') AS {name}" for name in VISITOR_RECORD.names
)
_RAW_AND_TYPED_RECORDS = (
    f"SELECT response_id, {_RECORD_FIELDS}, {VISIT_COLUMNS} FROM ({_RECORDS})"
)

UNWRAPPED_RECORDS = f"SELECT response_id, {_RECORD_FIELDS} FROM ({_RECORDS})"
WIDENED_CODES = f"SELECT response_id, signguCode, signguCode || '00000' AS district_code10 FROM ({UNWRAPPED_RECORDS})"
TRUNCATED_COUNTS = (
    f"SELECT response_id, touNum, visitors FROM ({_RAW_AND_TYPED_RECORDS})"
)
PARSED_DATES = (
    f"SELECT response_id, baseYmd, visit_date FROM ({_RAW_AND_TYPED_RECORDS})"
)
STACKED_PAGES = (
    f"SELECT fetch_id, page_no, response_id, {VISIT_COLUMNS} FROM ({_RECORDS})"
)
NEW_VISIT_ROWS = f"SELECT * EXCLUDE (fetch_id) FROM ({FETCHED_VISITS})"
EXTENDED_HISTORY = f"FROM ({TYPED_HISTORY}) UNION ALL BY NAME FROM ({FETCHED_VISITS})"
KEPT_ANSWERS = f"SELECT response_id, run_date, course_id, fetched_at FROM ({CLASSIFIED_RESPONSES}) WHERE outcome = 'usable'"
NEW_WEATHER_ROWS = (
    f"SELECT * EXCLUDE (run_date, course_id), run_date FROM ({COURSE_FORECASTS})"
)
REQUESTED_ISSUES = """
SELECT response_id, run_date, strftime(run_date - 1, '%Y%m%d12') AS forecast_base FROM forecast_responses
"""

# Staging

RAW_VISITS = "SELECT * FROM visits"
STAGED_DISTRICTS = "SELECT district_code, province_name, district_name FROM districts"
STAGED_SPOTS = "SELECT spot_name, district_code, theme FROM spots"
STAGED_WEATHER = f"SELECT spot_name, forecast_ts, course_area_id, spot_area_name, {MEASURE_COLUMNS} FROM weather"
STAGED_VISITS = """
SELECT left(district_code10, 5) AS district_code, visit_date, weekday_name, visitor_type, visitors FROM visits
"""
STAGED_PROVINCES = "SELECT province_code, province_name FROM provinces"
VIEW_SIZES = " UNION ALL ".join(
    f"SELECT 'staged_{table}' AS view_name, count(*) AS row_count FROM {table}"
    for table in ("provinces", "districts", "spots", "visits", "weather")
)
SHORTENED_CODES = (
    "SELECT district_code10, left(district_code10, 5) AS district_code FROM visits"
)
VISITS_WITH_A_DATE = f"FROM ({STAGED_VISITS}) WHERE visit_date IS NOT NULL"
VISIT_MONTHS = f"SELECT district_code, visit_date, month(visit_date)::INT AS month FROM ({STAGED_VISITS})"
VISIT_SEASONS = (
    f"SELECT district_code, visit_date, {SEASON} AS season FROM ({STAGED_VISITS})"
)
FORECAST_DAY_KEYS = "SELECT spot_name, forecast_ts, strftime(forecast_ts, '%Y%m%d') AS day_key FROM weather"
ROUNDED_TEMPERATURES = (
    "SELECT spot_name, temperature, round(temperature) + 0.0 AS rounded FROM weather"
)
FORECAST_HOURS = """
SELECT spot_name, forecast_ts, hour(forecast_ts)::INT AS forecast_hour FROM weather WHERE forecast_ts IS NOT NULL
"""

# Joins

PLACE_KEYS = (
    "SELECT district_code, province_name || district_name AS place_key FROM districts"
)
SPOT_DISTRICTS = f"SELECT * EXCLUDE (province_code) FROM ({SPOT_DIM})"
SPOT_PROVINCES = f"SELECT spot_name, province_code, province_name FROM ({SPOT_DIM})"
PLACED_VISITS = f"FROM ({VISITS_WITH_A_DATE}) JOIN ({PLACE_KEYS}) USING (district_code)"
PLACED_FORECASTS = f"""
SELECT place_key, forecast_ts::DATE AS visit_date, hour(forecast_ts)::INT AS forecast_hour, spot_name, {MEASURE_COLUMNS}
FROM weather JOIN spots USING (spot_name) JOIN ({PLACE_KEYS}) USING (district_code) WHERE forecast_ts IS NOT NULL
"""
MATCHED_PLACES = f"""
SELECT place_key, district_code, pair.* EXCLUDE (w, v)
FROM ({pairs()}) pair JOIN ({PLACE_KEYS}) ON district_code = left(pair.v.district_code10, 5)
"""
FACT_ROW_KEYS = (
    f"SELECT visit_date, forecast_hour, spot_name, {ROW_KEY} AS row_key FROM ({FACT})"
)
FACT_DAYS = f"SELECT DISTINCT visit_date FROM ({FACT})"
MART_PAIRS = f"SELECT spot_name, * EXCLUDE (spot_name) FROM ({FACT}) LEFT JOIN ({SPOT_DIM}) USING (spot_name)"

# Aggregates

MEAN_VISITORS = f"SELECT * EXCLUDE ({MEASURE_COLUMNS}) FROM ({BY_VISITOR_TYPE})"
MEAN_WEATHER = f"SELECT * EXCLUDE (visitors) FROM ({BY_VISITOR_TYPE})"
TOTAL_VISITORS = f"SELECT * EXCLUDE ({MEASURE_COLUMNS}) FROM ({DISTRICT_TOTAL})"
TOTAL_WEATHER = f"SELECT * EXCLUDE (total_visitors) FROM ({DISTRICT_TOTAL})"

# Writes

REIMPORTED_EXPORT = """
SELECT nullif(district_code10, '') AS district_code10, nullif(district_name, '') AS district_name,
    nullif(weekday_name, '') AS weekday_name, nullif(visitor_type, '') AS visitor_type, visitors, visit_date
FROM visits
"""
