"""Plain SQL equivalents of the source readers, run on DuckDB by the tests."""


def _parse_truncated_long(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '-?\d{{1,15}}(\.\d+)?') THEN split_part({expr}, '.', 1)::BIGINT END"


def _parse_date(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{8}}') THEN try_strptime({expr}, '%Y%m%d')::DATE END"


def _json_field(name: str) -> str:
    return f"json_extract_string(item, '$.{name}')"


def _int_field(name: str) -> str:
    return rf"CASE WHEN regexp_full_match({_json_field(name)}, '[-+]?\d+') THEN try_cast({_json_field(name)} AS INT) END"


def _double_field(name: str) -> str:
    return f"CASE WHEN isfinite(try_cast({_json_field(name)} AS DOUBLE)) THEN {_json_field(name)}::DOUBLE END"


def _csv_field(expr: str) -> str:
    quoted = f"""'"' || replace({expr}, '"', '""') || '"'"""
    return rf"""CASE WHEN regexp_matches({expr}, '[,"\r\n]') THEN {quoted} ELSE coalesce({expr}, '') END"""


def _unwrap_envelope(log_table: str) -> str:
    """Build a query that adds ``items`` as JSON, and ``records`` as a list if they are a non-empty array of objects."""
    return f"""
SELECT *, CASE WHEN json_type(items, '$.item') = 'ARRAY' AND list_distinct(json_type(items, '$.item[*]')) = ['OBJECT']
    THEN json_extract(items, '$.item[*]') END AS records
FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.response.body.items') AS items FROM {log_table})
"""


# Forecast feed

_FORECAST_COLUMNS = rf"""
    CASE WHEN length({_json_field("tm")}) = 16 THEN try_strptime({_json_field("tm")}, '%Y-%m-%d %H:%M') END AS forecast_ts,
    {_json_field("thema")} AS theme, {_json_field("courseAreaId")} AS course_area_id, {_json_field("spotName")} AS spot_name,
    {_json_field("spotAreaName")} AS spot_area_name, {_double_field("th3")} AS temperature, {_double_field("ws")} AS wind_speed,
    {_int_field("sky")} AS sky_code, {_int_field("rhm")} AS humidity, {_int_field("pop")} AS precip_prob
"""

CLASSIFIED_RESPONSES = f"""
SELECT *, CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
    WHEN records IS NULL THEN 'no_items' ELSE 'usable' END AS outcome
FROM ({_unwrap_envelope("forecast_responses")})
"""

FORECAST_ITEMS = f"""
SELECT response_id, item_no::INT AS item_no, run_date, course_id, {_FORECAST_COLUMNS}
FROM (
    SELECT response_id, run_date, course_id, unnest(records) AS item, generate_subscripts(records, 1) AS item_no
    FROM ({CLASSIFIED_RESPONSES}) WHERE outcome = 'usable'
)
"""

LAST_ITEMS = f"""
SELECT run_date, course_id, response_id, fetched_at, {_FORECAST_COLUMNS}
FROM (SELECT *, records[-1] AS item FROM ({CLASSIFIED_RESPONSES}) WHERE outcome = 'usable')
"""

LATEST_RESPONSES = f"""
FROM ({LAST_ITEMS})
QUALIFY row_number() OVER (PARTITION BY run_date, course_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""

COURSE_FORECASTS = (
    f"SELECT * EXCLUDE (response_id, fetched_at) FROM ({LATEST_RESPONSES})"
)

# Visitor feed

CLASSIFIED_PAGES = rf"""
SELECT *, CASE
    WHEN list_bool_and([{_parse_truncated_long(_json_field("touNum"))} IS NOT NULL FOR item IN records]) THEN 'data'
    WHEN records IS NOT NULL THEN 'bad_count'
    WHEN items::VARCHAR IN ('""', '{{}}', '[]') THEN CASE WHEN page_no = 1 THEN 'empty_day' ELSE 'complete' END
    ELSE 'bad_body' END AS verdict
FROM ({_unwrap_envelope("visitor_pages")})
"""

_LATEST_PAGES = f"""
FROM ({CLASSIFIED_PAGES})
QUALIFY row_number() OVER (PARTITION BY fetch_id, page_no ORDER BY fetched_at DESC, response_id DESC) = 1
"""

FETCH_OUTCOMES = f"""
WITH counted AS ({_LATEST_PAGES}), leading_pages AS (
    FROM counted WHERE verdict = 'data' AND page_no >= 1
    QUALIFY page_no = row_number() OVER (PARTITION BY fetch_id ORDER BY page_no)
), walks AS (
    SELECT fetch_id, f.request_date, (count(page_no) + 1)::INT AS stop_page,
        coalesce(sum(len(records)), 0)::BIGINT AS record_count
    FROM (SELECT fetch_id, min(request_date) AS request_date FROM visitor_pages GROUP BY ALL) f
    LEFT JOIN leading_pages USING (fetch_id) GROUP BY ALL
)
SELECT w.fetch_id, w.request_date, coalesce(verdict, 'missing_page') AS outcome, stop_page, record_count
FROM walks w LEFT JOIN counted c ON c.fetch_id = w.fetch_id AND c.page_no = stop_page
"""

VISIT_COLUMNS = f"""
    nullif({_json_field("signguCode")}, '') || '00000' AS district_code10, nullif({_json_field("signguNm")}, '') AS district_name,
    nullif({_json_field("daywkDivNm")}, '') AS weekday_name, nullif({_json_field("touDivNm")}, '') AS visitor_type,
    {_parse_truncated_long(_json_field("touNum"))} AS visitors, {_parse_date(_json_field("baseYmd"))} AS visit_date
"""

FETCHED_VISITS = f"""
SELECT fetch_id, {VISIT_COLUMNS}
FROM (
    SELECT fetch_id, unnest(records) AS item FROM ({_LATEST_PAGES}) JOIN ({FETCH_OUTCOMES}) USING (fetch_id)
    WHERE outcome = 'complete' AND page_no BETWEEN 1 AND stop_page - 1
)
"""

DAYS_WITHOUT_VISITS = f"""
SELECT request_date FROM ({FETCH_OUTCOMES}) GROUP BY ALL HAVING NOT bool_or(outcome = 'complete')
"""

# Feed requests


def _build_requests_sql(days_sql: str, course_runs_sql: str) -> str:
    return f"""
SELECT DISTINCT 'visitors' AS feed, request_date, NULL::BIGINT AS course_id,
    strftime(request_date, 'numOfRows=10000&pageNo=1&MobileOS=ETC&MobileApp=TestApp&startYmd=%Y%m%d&endYmd=%Y%m%d')
        || '&_type=json' AS query_string
FROM ({days_sql})
UNION ALL
SELECT DISTINCT 'forecasts', run_date, course_id,
    strftime(run_date - 1, 'pageNo=1&numOfRows=1000000&dataType=JSON&CURRENT_DATE=%Y%m%d12&HOUR=00&COURSE_ID=')
        || course_id
FROM ({course_runs_sql})
"""


LOGGED_REQUESTS = _build_requests_sql("FROM visitor_pages", "FROM forecast_responses")
RETRY_REQUESTS = _build_requests_sql(
    f"FROM ({FETCH_OUTCOMES}) WHERE outcome <> 'complete'",
    f"""SELECT unnest((SELECT list(DISTINCT run_date) FROM forecast_responses)) AS run_date, course_id
    FROM (SELECT course_id FROM spots UNION SELECT course_id FROM forecast_responses)
    EXCEPT SELECT run_date, course_id FROM ({CLASSIFIED_RESPONSES}) WHERE outcome = 'usable'""",
)

# History files

_SPLIT_LINES = """
SELECT *, [
    nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM history_lines WHERE line_no <> 1 AND line_text <> ''
"""

VALIDATED_LINES = f"""
SELECT *, len(fields)::INT AS field_count, CASE WHEN len(fields) > 6 THEN 'too_many_fields'
    WHEN fields[5] IS NOT NULL AND visitors IS NULL THEN 'bad_count'
    WHEN fields[6] IS NOT NULL AND visit_date IS NULL THEN 'bad_date'
    WHEN len(fields) < 6 THEN 'padded' END AS problem
FROM (
    SELECT *, fields[1] AS district_code10, fields[2] AS district_name, fields[3] AS weekday_name,
        fields[4] AS visitor_type, {_parse_truncated_long("fields[5]")} AS visitors, {_parse_date("fields[6]")} AS visit_date
    FROM ({_SPLIT_LINES})
)
"""

PROBLEM_LINES = f"""
SELECT file_id, line_no, line_text, field_count, problem FROM ({VALIDATED_LINES}) WHERE problem IS NOT NULL
"""

TYPED_HISTORY = f"""
SELECT district_code10, district_name, weekday_name, visitor_type, visitors, visit_date
FROM ({VALIDATED_LINES}) WHERE coalesce(problem, 'padded') = 'padded'
"""

EXPORTED_LINES = f"""
SELECT concat_ws(',', {_csv_field("district_code10")}, {_csv_field("district_name")}, {_csv_field("weekday_name")},
    {_csv_field("visitor_type")}, coalesce(visitors::VARCHAR, ''), coalesce(strftime(visit_date, '%Y%m%d'), '')
) AS line_text
FROM visits
"""

ALL_WEATHER = "SELECT * FROM weather"
