"""Reference SQL for the audits, computed over the actual fact rows. The tests run it on DuckDB."""

from footfall.functions.dates import WEEKDAY_NAMES
from footfall.plans.equivalent_sql import (
    CURRENT_VISITS,
    DISTRICT_DAILY,
    FACT,
    ROW_KEY,
    SPOT_DIM,
    pairs,
)
from footfall.schemas import RAW_VISITS, RAW_WEATHER
from footfall.sources.equivalent_sql import (
    CLASSIFIED_RESPONSES,
    CLASSIFIED_PAGES,
    TYPED_HISTORY,
)


def _build_violations_sql(table: str, columns: list[str], **rules: str) -> str:
    rules = {
        "null_value": " OR ".join(f"{name} IS NULL" for name in columns),
        "repeated": "copy_no > 1",
        **rules,
    }
    numbered = f"SELECT *, row_number() OVER (PARTITION BY {', '.join(columns)}) AS copy_no FROM {table}"
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS rule_name, count(*) FILTER ({condition}) AS bad_rows,"
        f" count(*) AS total_rows FROM ({numbered})"
        for name, condition in rules.items()
    )


_VISIT_VIOLATIONS = _build_violations_sql(
    "visits",
    RAW_VISITS.names,
    bad_code="district_code10 NOT LIKE '_____00000'",
    unknown_code="""district_code10 IS NOT NULL
        AND left(district_code10, 5) NOT IN (SELECT district_code FROM districts)""",
    negative_count="visitors < 0",
    wrong_weekday=f"weekday_name <> {list(WEEKDAY_NAMES)}[isodow(visit_date)]",
)
_WEATHER_VIOLATIONS = _build_violations_sql(
    "weather",
    RAW_WEATHER.names,
    out_of_range="""abs(temperature) > 50 OR wind_speed < 0 OR sky_code NOT BETWEEN 1 AND 4
        OR humidity NOT BETWEEN 0 AND 100 OR precip_prob NOT BETWEEN 0 AND 100""",
    late="loaded_at::DATE > run_date",
)
RAW_VIOLATIONS = f"{_VISIT_VIOLATIONS} UNION ALL {_WEATHER_VIOLATIONS}"

VISIT_GAPS = f"""
WITH counts AS ({CURRENT_VISITS}), gaps AS (
    SELECT district_code, visitor_type, visit_date + 1 AS gap_start,
        lead(visit_date) OVER (PARTITION BY district_code, visitor_type ORDER BY visit_date) - 1 AS gap_end
    FROM counts
)
SELECT *, (gap_end - gap_start + 1)::INT AS missing_days,
    NOT EXISTS (FROM (SELECT DISTINCT visit_date FROM counts) WHERE visit_date BETWEEN gap_start AND gap_end)
        AS feed_wide
FROM gaps WHERE gap_start <= gap_end
"""

RECONCILIATION = f"""
WITH sides AS (
    SELECT side, district_code10, visit_date, visitor_type, sum(visitors) AS visitors
    FROM (SELECT 'history' AS side, * FROM ({TYPED_HISTORY}) UNION ALL BY NAME SELECT 'table' AS side, * FROM visits)
    WHERE district_code10 IS NOT NULL AND visit_date IS NOT NULL AND visitor_type IS NOT NULL AND visitors IS NOT NULL
    GROUP BY ALL
)
SELECT visit_date, CASE WHEN t.side IS NULL THEN 'history_only' WHEN h.side IS NULL THEN 'table_only'
        WHEN h.visitors = t.visitors THEN 'equal' ELSE 'different' END AS outcome,
    count(*) AS key_count, coalesce(sum(h.visitors), 0)::BIGINT AS history_visitors,
    coalesce(sum(t.visitors), 0)::BIGINT AS table_visitors
FROM (FROM sides WHERE side = 'history') h
FULL JOIN (FROM sides WHERE side = 'table') t USING (district_code10, visit_date, visitor_type)
GROUP BY ALL
"""

_NORMALIZED_SPOT_NAME = r"""translate(regexp_replace(nfc_normalize(spot_name), '[ \t\r\n]', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded"""

UNMATCHED_SPOT_NAMES = f"""
SELECT w.spot_name, forecast_rows, count(s.spot_name) AS candidate_count, min(s.spot_name) AS suggested_name
FROM (
    SELECT spot_name, {_NORMALIZED_SPOT_NAME}, count(*) AS forecast_rows
    FROM weather ANTI JOIN spots USING (spot_name) WHERE spot_name IS NOT NULL GROUP BY ALL
) w LEFT JOIN (SELECT DISTINCT spot_name, {_NORMALIZED_SPOT_NAME} FROM spots) s USING (folded)
GROUP BY ALL
"""

SPOT_FANOUT = f"""
SELECT *, located_listings * listings AS mart_weight, place_count > 1 AS mixes_districts,
    (SELECT count(*) FROM weather WHERE weather.spot_name = repeated.spot_name) AS forecast_rows
FROM (
    SELECT spot_name, count(*) AS listings, count(district_code) AS located_listings,
        count(DISTINCT province_name || district_name) AS place_count
    FROM ({SPOT_DIM}) WHERE spot_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
) repeated
"""

MERGED_CODES = """
WITH keyed AS (SELECT *, province_name || district_name AS place_key FROM districts), merged AS (
    SELECT place_key, string_agg(district_code, ',' ORDER BY district_code) AS district_codes,
        count(DISTINCT (province_name, district_name)) AS name_pairs
    FROM keyed GROUP BY ALL HAVING count(*) > 1
), days AS (
    SELECT place_key, visit_date, count(DISTINCT district_code) AS codes
    FROM visits JOIN keyed ON district_code = left(district_code10, 5) WHERE visit_date IS NOT NULL GROUP BY ALL
)
SELECT place_key, district_codes, name_pairs, count(codes) AS reported_days, count(*) FILTER (codes > 1) AS overlap_days
FROM merged LEFT JOIN days USING (place_key) GROUP BY ALL
"""

FORECAST_MATCHES = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM weather),
yields AS (SELECT w.row_no, count(*) AS n FROM ({pairs("FROM numbered")}) GROUP BY ALL),
judged AS (
    SELECT run_date, n, CASE WHEN forecast_ts IS NULL THEN 'no_time' WHEN spot_name IS NULL THEN 'no_name'
        WHEN NOT EXISTS (FROM spots WHERE spots.spot_name = numbered.spot_name) THEN 'unknown_spot'
        WHEN NOT EXISTS (FROM spots JOIN districts USING (district_code) WHERE spots.spot_name = numbered.spot_name)
            THEN 'unknown_district'
        WHEN n IS NULL THEN 'no_visits' ELSE 'matched' END AS outcome
    FROM numbered LEFT JOIN yields USING (row_no)
)
SELECT run_date, outcome, count(*) AS forecast_rows, coalesce(sum(n), 0)::BIGINT AS fact_rows FROM judged GROUP BY ALL
"""

ROW_KEY_COLLISIONS = f"""
SELECT visit_date, forecast_hour, spot_name, row_key, fact_rows
FROM (SELECT visit_date, forecast_hour, spot_name, {ROW_KEY} AS row_key, count(*) AS fact_rows
    FROM ({FACT}) GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY row_key) > 1
"""

LATE_FACT_ROWS = f"""
WITH timed AS (SELECT visit_date, spot_name, greatest(w.loaded_at, v.loaded_at) AS ready_at FROM ({pairs()}))
SELECT visit_date, closed_at, max(ready_at) AS complete_at,
    count(*) FILTER (ready_at = closed_at) AS kept_rows, count(*) FILTER (ready_at > closed_at) AS lost_rows,
    count(DISTINCT spot_name) - count(DISTINCT spot_name) FILTER (ready_at = closed_at) AS lost_spots
FROM (SELECT *, min(ready_at) OVER (PARTITION BY visit_date) AS closed_at FROM timed)
GROUP BY ALL
"""

MART_DISTORTION = f"""
SELECT district_code, count(*) AS day_count,
    count(*) FILTER (abs(visitors - reported) > 0.01::DOUBLE * abs(reported)) AS distorted_days,
    avg(visitors) AS mart_visitors, avg(reported) AS reported_visitors,
    avg(visitors) / nullif(avg(reported), 0) AS visitor_ratio
FROM ({DISTRICT_DAILY})
JOIN (SELECT district_code, visit_date, sum(visitors) AS reported FROM ({CURRENT_VISITS}) GROUP BY ALL)
    USING (district_code, visit_date)
WHERE visitors IS NOT NULL GROUP BY ALL
"""

FEED_HEALTH = f"""
WITH answers AS (
    SELECT 'visitors' AS feed, request_date, [fetch_id, page_no] AS request, fetched_at,
        verdict IN ('data', 'complete', 'empty_day') AS good
    FROM ({CLASSIFIED_PAGES})
    UNION ALL SELECT 'forecasts', run_date, [course_id], fetched_at, outcome = 'usable' FROM ({CLASSIFIED_RESPONSES})
), requests AS (
    SELECT feed, request_date, request, count(*) AS attempts, bool_or(good) AS ever_good,
        first(good ORDER BY fetched_at, good) AS first_good, min(fetched_at::DATE) FILTER (good) AS good_on
    FROM answers GROUP BY ALL
)
SELECT feed, request_date, count(*) AS requests, sum(attempts)::BIGINT AS attempts,
    count(*) FILTER (NOT ever_good) AS failed_requests,
    count(*) FILTER (ever_good AND NOT first_good) AS recovered_requests,
    max(good_on - request_date)::INT AS max_delay_days
FROM requests GROUP BY ALL
"""

_SENTINEL_CONDITIONS = {
    "temperature": "abs(temperature) > 50",
    "wind_speed": "wind_speed < 0",
    "sky_code": "sky_code NOT BETWEEN 1 AND 4",
    "humidity": "humidity NOT BETWEEN 0 AND 100",
    "precip_prob": "precip_prob NOT BETWEEN 0 AND 100",
}

REPAIRED_WEATHER = f"""
SELECT w.* REPLACE (
        coalesce(suggested_name, w.spot_name) AS spot_name,
        {", ".join(f"if({condition}, NULL, {measure}) AS {measure}" for measure, condition in _SENTINEL_CONDITIONS.items())}
    ),
    fixes.spot_name AS misspelt_as, {" + ".join(f"if({condition}, 1, 0)" for condition in _SENTINEL_CONDITIONS.values())} AS marker_count
FROM weather w LEFT JOIN ({UNMATCHED_SPOT_NAMES}) fixes ON fixes.spot_name = w.spot_name AND candidate_count = 1
"""
