"""Reference implementations of the models in plain, unoptimized SQL. The tests run them on DuckDB.

Each input table must be registered as a view of the same name.
"""

from footfall.schemas import MEASURES

SEASON = """CASE WHEN month(visit_date) BETWEEN 3 AND 5 THEN 'SPRING'
    WHEN month(visit_date) BETWEEN 6 AND 8 THEN 'SUMMER'
    WHEN month(visit_date) BETWEEN 9 AND 11 THEN 'FALL' ELSE 'WINTER' END"""
ROW_KEY = "visit_date::VARCHAR || forecast_hour::VARCHAR || spot_name"
MEASURE_COLUMNS = ", ".join(MEASURES)
_ROUNDED_MEANS = ", ".join(
    f"round(avg({measure})) + 0.0 AS {measure}" for measure in MEASURES
)

SPOT_DIM = """
SELECT s.spot_name, s.theme, d.district_code, d.province_name, d.district_name, p.province_code
FROM spots s
LEFT JOIN districts d ON d.district_code = s.district_code
LEFT JOIN provinces p ON p.province_name = d.province_name
"""


def pairs(weather_sql: str = "FROM weather", visits_sql: str = "FROM visits") -> str:
    """Return the fact query over the given raw table queries, with the full source rows as ``w`` and ``v``."""
    return f"""
SELECT v.visit_date, hour(w.forecast_ts)::INT AS forecast_hour, w.spot_name, {MEASURE_COLUMNS},
    v.weekday_name, v.visitors, v.visitor_type, w, v
FROM ({weather_sql}) w
JOIN spots s ON s.spot_name = w.spot_name
JOIN districts here ON here.district_code = s.district_code
JOIN districts there ON there.province_name || there.district_name = here.province_name || here.district_name
JOIN ({visits_sql}) v ON left(v.district_code10, 5) = there.district_code AND v.visit_date = w.forecast_ts::DATE
"""


def build_fact_sql(
    weather_sql: str = "FROM weather", visits_sql: str = "FROM visits"
) -> str:
    """Return the fact query over the given raw table queries."""
    return f"SELECT * EXCLUDE (w, v) FROM ({pairs(weather_sql, visits_sql)})"


def by_visitor_type(fact_sql: str, spot_dim_sql: str = SPOT_DIM) -> str:
    """Return the visitor type mart query over the given fact and dimension queries."""
    return f"""
SELECT district_code, province_name, district_name, visit_date, {SEASON} AS season, forecast_hour,
    visitor_type, weekday_name, province_code, avg(visitors) AS visitors, {_ROUNDED_MEANS}
FROM ({fact_sql}) LEFT JOIN ({spot_dim_sql}) USING (spot_name)
GROUP BY ALL
"""


def district_total(fact_sql: str, spot_dim_sql: str = SPOT_DIM) -> str:
    """Return the district total mart query over the given fact and dimension queries."""
    return f"""
SELECT district_code, province_name, district_name, visit_date, season, forecast_hour,
    weekday_name, province_code, sum(visitors) AS total_visitors, {_ROUNDED_MEANS}
FROM ({by_visitor_type(fact_sql, spot_dim_sql)})
GROUP BY ALL
"""


FACT = build_fact_sql()
BY_VISITOR_TYPE = by_visitor_type(FACT)
DISTRICT_TOTAL = district_total(FACT)

DISTRICT_DAILY = f"""
WITH total AS ({DISTRICT_TOTAL}),
hours AS (SELECT district_code, visit_date, forecast_hour, sum(total_visitors) AS visitors FROM total GROUP BY ALL),
counts AS (SELECT district_code, visit_date, avg(visitors) AS visitors FROM hours GROUP BY ALL)
SELECT district_code, visit_date, province_name, district_name, province_code, season, visitors,
    {", ".join(f"avg({measure}) AS {measure}" for measure in MEASURES)}
FROM total JOIN counts USING (district_code, visit_date)
GROUP BY ALL
"""

CURRENT_VISITS = """
SELECT left(district_code10, 5) AS district_code, visit_date, visitor_type, visitors, loaded_at,
    count(*) OVER same_key AS versions
FROM visits
WHERE district_code10 IS NOT NULL AND visit_date IS NOT NULL AND visitor_type IS NOT NULL AND visitors IS NOT NULL
WINDOW same_key AS (PARTITION BY left(district_code10, 5), visit_date, visitor_type)
QUALIFY row_number() OVER (same_key ORDER BY loaded_at DESC, visitors DESC) = 1
"""

FEED_CALENDAR = """
WITH v AS (
    SELECT visit_date AS calendar_date, count(*) AS n, count(DISTINCT left(district_code10, 5)) AS different
    FROM visits GROUP BY ALL
), w AS (
    SELECT forecast_ts::DATE AS calendar_date, count(*) AS n, count(DISTINCT spot_name) AS different
    FROM weather GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (FROM v UNION ALL FROM w)
)
SELECT calendar_date, coalesce(v.n, 0) AS visit_rows, coalesce(v.different, 0) AS district_count,
    coalesce(w.n, 0) AS forecast_rows, coalesce(w.different, 0) AS spot_count,
    CASE WHEN v.n > 0 AND w.n > 0 THEN 'both' WHEN v.n > 0 THEN 'visits_only'
        WHEN w.n > 0 THEN 'weather_only' ELSE 'neither' END AS coverage
FROM calendar LEFT JOIN v USING (calendar_date) LEFT JOIN w USING (calendar_date)
"""

VISITS_WITH_LATEST_FORECAST = f"""
WITH totals AS (
    SELECT district_code, visit_date, province_name || district_name AS place, sum(visitors)::BIGINT AS visitors
    FROM ({CURRENT_VISITS}) LEFT JOIN districts USING (district_code) GROUP BY ALL
), forecasts AS (
    SELECT place, forecast_ts::DATE AS forecast_date, count(*) AS n,
        avg(temperature) AS temperature, avg(precip_prob) AS precip_prob
    FROM weather JOIN (
        SELECT DISTINCT spot_name, province_name || district_name AS place
        FROM spots JOIN districts USING (district_code)
    ) USING (spot_name)
    GROUP BY ALL
)
SELECT district_code, visit_date, visitors, forecast_date, coalesce(n, 0) AS forecast_rows, temperature, precip_prob
FROM totals t LEFT JOIN forecasts f ON f.place = t.place AND forecast_date BETWEEN visit_date - 3 AND visit_date
QUALIFY row_number() OVER (PARTITION BY district_code, visit_date ORDER BY forecast_date DESC) = 1
"""
