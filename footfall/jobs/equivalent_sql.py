"""Reference SQL for the expected output tables of the jobs. The tests run these queries on DuckDB."""

from footfall.audits.equivalent_sql import REPAIRED_WEATHER
from footfall.plans.equivalent_sql import (
    BY_VISITOR_TYPE,
    CURRENT_VISITS,
    DISTRICT_TOTAL,
    FACT,
    MEASURE_COLUMNS,
)
from footfall.schemas import MEASURES
from footfall.sources.equivalent_sql import (
    COURSE_FORECASTS,
    FETCHED_VISITS,
    CLASSIFIED_RESPONSES,
)

CONTROL_TOTALS = f"""
SELECT table_name, visit_date, count(*) AS row_count, sum(visitors) AS visitor_sum, sum(temperature) AS temperature_sum
FROM (
    SELECT 'visit_weather' AS table_name, visit_date, visitors::DOUBLE AS visitors, temperature FROM ({FACT})
    UNION ALL SELECT 'by_visitor_type', visit_date, visitors, temperature FROM ({BY_VISITOR_TYPE})
    UNION ALL SELECT 'district_total', visit_date, total_visitors, temperature FROM ({DISTRICT_TOTAL})
    UNION ALL SELECT 'spot_dim', NULL, NULL, NULL FROM spots
)
GROUP BY ALL
"""

ANSWER_OUTCOMES = f"""
SELECT response_id, run_date, course_id, outcome, if(outcome = 'usable', len(records), 0)::INT AS item_count
FROM ({CLASSIFIED_RESPONSES})
"""

INGESTED_WEATHER = f"""
SELECT * EXCLUDE (loaded_at) FROM weather UNION ALL BY NAME SELECT * EXCLUDE (course_id) FROM ({COURSE_FORECASTS})
"""

VISITS_AFTER_RERUN = f"""
WITH batch AS (SELECT * EXCLUDE (fetch_id) FROM ({FETCHED_VISITS}) WHERE visit_date IS NOT NULL)
SELECT * EXCLUDE (loaded_at) FROM visits ANTI JOIN batch USING (visit_date) UNION ALL BY NAME FROM batch
"""

MERGED_COUNTS = f"""
WITH source AS (
    SELECT left(district_code10, 5) AS district_code, visit_date, visitor_type,
        last(visitors ORDER BY fetch_id, visitors) AS visitors
    FROM ({FETCHED_VISITS})
    WHERE district_code10 IS NOT NULL AND visit_date IS NOT NULL AND visitor_type IS NOT NULL GROUP BY ALL
)
SELECT district_code, visit_date, visitor_type, coalesce(s.visitors, t.visitors) AS visitors,
    t.visitors AS previous_visitors,
    CASE WHEN t.versions IS NULL THEN 'inserted' WHEN s.visitors <> t.visitors THEN 'updated' ELSE 'kept' END
        AS merge_action
FROM ({CURRENT_VISITS}) t FULL JOIN source s USING (district_code, visit_date, visitor_type)
"""

CLEAN_DAYS = f"""
WITH homes AS (
    FROM (SELECT DISTINCT spot_name, province_name, district_name FROM spots JOIN districts USING (district_code))
    QUALIFY count(*) OVER (PARTITION BY spot_name) = 1
), forecasts AS (
    SELECT province_name, district_name, forecast_ts::DATE AS visit_date, count(DISTINCT spot_name) AS spots_seen,
        {", ".join(f"avg({measure}) AS {measure}" for measure in MEASURES)}
    FROM (SELECT DISTINCT spot_name, forecast_ts, {MEASURE_COLUMNS} FROM ({REPAIRED_WEATHER})) JOIN homes USING (spot_name)
    GROUP BY ALL
), by_type AS (
    SELECT province_name, district_name, visit_date, visitor_type, avg(visitors) AS visitors
    FROM ({CURRENT_VISITS}) JOIN districts USING (district_code) WHERE visitors >= 0 GROUP BY ALL
)
SELECT province_name, district_name, visit_date, visitors, coalesce(spots_seen, 0) AS spot_count, {MEASURE_COLUMNS}
FROM (SELECT province_name, district_name, visit_date, sum(visitors) AS visitors FROM by_type GROUP BY ALL)
LEFT JOIN forecasts USING (province_name, district_name, visit_date)
"""
