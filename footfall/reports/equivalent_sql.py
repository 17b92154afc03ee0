"""Plain SQL equivalents of the reports, run on DuckDB by the tests."""

from footfall.plans.equivalent_sql import (
    BY_VISITOR_TYPE,
    CURRENT_VISITS,
    DISTRICT_DAILY,
    FACT,
    MEASURE_COLUMNS,
    SEASON,
)
from footfall.sources.equivalent_sql import FORECAST_ITEMS, LATEST_RESPONSES

_VISITOR_AGGREGATES = "count(*) AS district_days, avg(visitors) AS mean_visitors"
_SKY_CLASS = "round(sky_code)::BIGINT AS sky_class"
_FROM_VALID_VISITS = (
    f"FROM ({CURRENT_VISITS}) JOIN districts USING (district_code) WHERE visitors >= 0"
)
_CROWDING = f"""
SELECT *, visitors / avg(visitors) OVER (PARTITION BY district_code) AS crowding
FROM ({DISTRICT_DAILY}) WHERE visitors > 0
"""
_UNPIVOT_MEASURES = (
    f"UNPIVOT INCLUDE NULLS (reading FOR measure_name IN ({MEASURE_COLUMNS}))"
)

BY_PERIOD = f"""
SELECT CASE WHEN year(visit_date) = 2024 THEN '2024' ELSE '2021-2022' END AS period_name,
    province_name, province_code, {_VISITOR_AGGREGATES}
FROM ({DISTRICT_DAILY}) WHERE year(visit_date) IN (2021, 2022, 2024) GROUP BY ALL
"""

BY_SEASON = f"""
SELECT season, {_VISITOR_AGGREGATES}, avg(temperature) AS mean_temperature, avg(precip_prob) AS mean_precip_prob
FROM ({DISTRICT_DAILY}) GROUP BY ALL
"""

BY_SKY = (
    f"SELECT {_SKY_CLASS}, {_VISITOR_AGGREGATES} FROM ({DISTRICT_DAILY}) GROUP BY ALL"
)

TEMPERATURE_RAIN_GRID = f"""
SELECT floor(temperature / 5)::BIGINT * 5 AS temperature_from, floor(precip_prob / 20)::BIGINT * 20 AS precip_from,
    {_VISITOR_AGGREGATES}, avg(crowding) AS mean_index
FROM ({_CROWDING}) GROUP BY ALL
"""

DASHBOARD_TOTALS = f"""
SELECT grouping(visit_year, province_name, season, sky_class)::INT AS totalled_over,
    visit_year, province_name, season, sky_class, count(*) AS district_days,
    count(DISTINCT district_code) AS district_count, sum(visitors) AS total_visitors, avg(visitors) AS mean_visitors
FROM (SELECT *, year(visit_date)::INT AS visit_year, {_SKY_CLASS} FROM ({DISTRICT_DAILY}))
GROUP BY CUBE (visit_year, province_name, season, sky_class) HAVING count(*) > 0
"""

THEME_BY_WEATHER = f"""
SELECT theme, season, {_SKY_CLASS}, count(DISTINCT (district_code, visit_date)) AS district_days,
    count(*) AS listing_days, avg(visitors) AS mean_visitors
FROM ({DISTRICT_DAILY}) JOIN spots USING (district_code) WHERE visitors IS NOT NULL GROUP BY ALL
"""

VISITOR_MIX = f"""
SELECT *, (nonlocal_visitors + foreign_visitors)
    / nullif(local_visitors + nonlocal_visitors + foreign_visitors + other_visitors, 0) AS outside_share
FROM (
    SELECT province_name, date_trunc('month', visit_date)::DATE AS month_start,
        sum(if(visitor_type LIKE '%(a)', visitors, 0))::BIGINT AS local_visitors,
        sum(if(visitor_type LIKE '%(b)', visitors, 0))::BIGINT AS nonlocal_visitors,
        sum(if(visitor_type LIKE '%(c)', visitors, 0))::BIGINT AS foreign_visitors,
        sum(if(right(visitor_type, 3) IN ('(a)', '(b)', '(c)'), 0, visitors))::BIGINT AS other_visitors
    {_FROM_VALID_VISITS} GROUP BY ALL
)
"""

TOP_DISTRICTS = f"""
SELECT season, visitor_type,
    row_number() OVER (PARTITION BY season, visitor_type ORDER BY mean_visitors DESC, district_code)::INT AS rank_no,
    district_code, province_name, district_name, day_count, mean_visitors
FROM (
    SELECT {SEASON} AS season, visitor_type, district_code, province_name, district_name,
        count(*) AS day_count, avg(visitors) AS mean_visitors
    {_FROM_VALID_VISITS} GROUP BY ALL
)
QUALIFY rank_no <= 10
"""

MOVING_AVERAGES = f"""
WITH totals AS (
    SELECT district_code, visit_date, sum(visitors)::BIGINT AS visitors FROM ({CURRENT_VISITS}) GROUP BY ALL
)
SELECT t.district_code, t.visit_date, t.visitors,
    avg(e.visitors) FILTER (t.visit_date - e.visit_date < 7) AS mean_7d,
    (count(*) FILTER (t.visit_date - e.visit_date < 7))::INT AS days_7d,
    avg(e.visitors) AS mean_28d, count(*)::INT AS days_28d,
    max(e.visitors) FILTER (t.visit_date - e.visit_date = 7) AS week_before
FROM totals t JOIN totals e ON e.district_code = t.district_code AND t.visit_date - e.visit_date BETWEEN 0 AND 27
GROUP BY ALL
"""

YEAR_OVER_YEAR = f"""
WITH by_type AS (
    SELECT province_name, district_name, visit_date, visitor_type, avg(visitors) AS visitors
    {_FROM_VALID_VISITS} GROUP BY ALL
), months AS (
    SELECT province_name, district_name, date_trunc('month', visit_date)::DATE AS month_start,
        count(DISTINCT visit_date) AS day_count, sum(visitors) / count(DISTINCT visit_date) AS mean_visitors
    FROM by_type GROUP BY ALL
)
SELECT m.*, year(e.month_start)::INT AS earlier_year, e.mean_visitors AS earlier_mean,
    m.mean_visitors / nullif(e.mean_visitors, 0) AS visitor_ratio
FROM months m LEFT JOIN months e ON e.province_name = m.province_name AND e.district_name = m.district_name
    AND month(e.month_start) = month(m.month_start) AND e.month_start < m.month_start
QUALIFY row_number() OVER (PARTITION BY m.province_name, m.district_name, m.month_start ORDER BY e.month_start DESC) = 1
"""

SPIKES = f"""
SELECT * EXCLUDE (days), (visitors - median_visitors) / median_deviation AS score
FROM (
    SELECT district_code, visit_date, visitor_type, visitors, median(visitors::DOUBLE) OVER alike AS median_visitors,
        mad(visitors::DOUBLE) OVER alike AS median_deviation, count(*) OVER alike AS days
    FROM ({CURRENT_VISITS}) WINDOW alike AS (PARTITION BY district_code, visitor_type, isodow(visit_date))
)
WHERE days >= 8 AND median_deviation > 0 AND abs(visitors - median_visitors) > 6 * median_deviation
"""

DISTRICT_CORRELATIONS = f"""
SELECT district_code, measure_name, count(visitors + reading) AS day_count,
    CASE WHEN count(visitors + reading) >= 3 AND isfinite(corr(visitors, reading)) THEN corr(visitors, reading) END
        AS correlation
FROM ({DISTRICT_DAILY}) {_UNPIVOT_MEASURES} GROUP BY ALL
"""

SEASONAL_RANK_CORRELATIONS = f"""
WITH ranked AS (
    SELECT season, measure_name, reading,
        rank() OVER (side ORDER BY round(crowding, 9)) + count(*) OVER (side ORDER BY round(crowding, 9)) AS x,
        rank() OVER (side ORDER BY reading) + count(*) OVER (side ORDER BY reading) + 0 * reading AS y
    FROM ({_CROWDING}) {_UNPIVOT_MEASURES} WINDOW side AS (PARTITION BY season, measure_name, reading IS NULL)
)
SELECT season, measure_name, count(reading) AS district_days,
    CASE WHEN count(reading) >= 3 AND isfinite(corr(x, y)) THEN corr(x, y) END AS rank_correlation
FROM ranked GROUP BY ALL
"""

MATCHED_RAIN_EFFECT = f"""
WITH days AS (
    SELECT province_name, district_code, visitor_type, visit_date, avg(visitors) AS visitors,
        avg(precip_prob) >= 60 AS wet
    FROM ({BY_VISITOR_TYPE})
    WHERE district_code IS NOT NULL AND visitor_type IS NOT NULL AND visitors + precip_prob IS NOT NULL GROUP BY ALL
), matched AS (
    SELECT *, avg(visitors) FILTER (NOT wet) OVER (
        PARTITION BY district_code, visitor_type, year(visit_date), month(visit_date), isodow(visit_date)
    ) AS expected
    FROM days
)
SELECT province_name, visitor_type, count(*) AS wet_days, sum(visitors) AS wet_visitors,
    sum(expected) AS expected_visitors, sum(visitors) / nullif(sum(expected), 0) AS visitor_ratio
FROM matched WHERE wet AND expected IS NOT NULL GROUP BY ALL
"""

BEST_DAYS = f"""
SELECT district_code, date_trunc('month', visit_date)::DATE AS month_start,
    row_number() OVER (same_month ORDER BY round(visitors, 6), visit_date)::INT AS rank_no,
    visit_date, visitors, temperature, precip_prob, count(*) OVER same_month AS pleasant_days
FROM ({DISTRICT_DAILY})
WHERE temperature BETWEEN 10 AND 26 AND precip_prob BETWEEN 0 AND 30 AND wind_speed BETWEEN 0 AND 8 AND visitors > 0
WINDOW same_month AS (PARTITION BY district_code, date_trunc('month', visit_date))
QUALIFY rank_no <= 3
"""

SPOT_VISITORS = f"""
WITH by_type AS (
    SELECT spot_name, visit_date, visitor_type, avg(visitors) AS visitors, max(precip_prob) AS precip_prob
    FROM ({FACT}) WHERE visitor_type IS NOT NULL AND visitors IS NOT NULL AND precip_prob BETWEEN 0 AND 100 GROUP BY ALL
), days AS (
    SELECT spot_name, visit_date, sum(visitors) AS visitors, max(precip_prob) >= 60 AS wet FROM by_type GROUP BY ALL
)
SELECT spot_name, count(*) FILTER (NOT wet) AS dry_days, count(*) FILTER (wet) AS wet_days,
    avg(visitors) FILTER (NOT wet) AS dry_visitors, avg(visitors) FILTER (wet) AS wet_visitors
FROM days GROUP BY ALL
"""

COURSE_OUTLOOK = f"""
SELECT *, coalesce(max_precip_prob, 0) >= 60 AND coalesce(last_precip_prob, 0) < 60 AS hidden_rain
FROM (
    SELECT run_date, course_id, count(*)::INT AS item_count, count(DISTINCT spot_name)::INT AS spot_count,
        min(temperature) AS min_temperature, max(temperature) AS max_temperature, max(precip_prob) AS max_precip_prob,
        first(spot_name ORDER BY precip_prob DESC, item_no) FILTER (precip_prob IS NOT NULL) AS wettest_spot,
        last(precip_prob ORDER BY item_no) AS last_precip_prob
    FROM ({FORECAST_ITEMS}) WHERE response_id IN (SELECT response_id FROM ({LATEST_RESPONSES})) GROUP BY ALL
)
"""

FREQUENT_SPOTS = """
SELECT theme, spot_name, count(*) AS forecast_rows, (sum(count(*)) OVER (PARTITION BY theme))::BIGINT AS theme_rows
FROM weather WHERE theme IS NOT NULL AND spot_name IS NOT NULL
GROUP BY theme, spot_name QUALIFY forecast_rows * 100 >= theme_rows
"""
