"""Reference SQL for the streaming output tables once all input is processed. The tests run it on DuckDB."""

from footfall.plans.equivalent_sql import MEASURE_COLUMNS, pairs
from footfall.schemas import MEASURES

DISTINCT_VISITS = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM visits"

LATEST_FORECASTS = f"""
SELECT spot_name, forecast_ts, loaded_at, {MEASURE_COLUMNS}, count(*) OVER (PARTITION BY spot_name) AS forecast_rows
FROM weather WHERE spot_name IS NOT NULL AND forecast_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY spot_name
    ORDER BY forecast_ts DESC, loaded_at DESC, {", ".join(f"{measure} DESC NULLS LAST" for measure in MEASURES)}
) = 1
"""

WEEKLY_WEATHER = """
SELECT district_code, date_trunc('week', forecast_ts)::DATE AS week_start, count(*) AS forecast_rows,
    count(*) FILTER (precip_prob >= 60) AS wet_rows, min(reading) AS min_temperature,
    max(reading) AS max_temperature, avg(reading) AS mean_temperature
FROM (SELECT *, CASE WHEN abs(temperature) <= 50 THEN temperature END AS reading FROM weather)
JOIN (SELECT DISTINCT spot_name, district_code FROM spots JOIN districts USING (district_code)) USING (spot_name)
WHERE forecast_ts IS NOT NULL GROUP BY ALL
"""

RAIN_SPELLS = """
WITH rainy AS (
    SELECT *,
        forecast_ts > lag(forecast_ts) OVER (PARTITION BY spot_name ORDER BY forecast_ts) + INTERVAL 36 HOUR AS opens
    FROM weather WHERE spot_name IS NOT NULL AND forecast_ts IS NOT NULL AND precip_prob BETWEEN 60 AND 100
)
SELECT spot_name, min(forecast_ts) AS spell_start, max(forecast_ts) AS spell_end,
    count(*) AS forecast_rows, max(precip_prob) AS max_precip_prob
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY spot_name ORDER BY forecast_ts) AS spell_no FROM rainy)
GROUP BY spot_name, spell_no
"""

LIVE_FACT = f"""
SELECT * EXCLUDE (w, v), greatest(w.loaded_at, v.loaded_at) AS matched_at FROM ({pairs()})
WHERE v.loaded_at BETWEEN w.loaded_at - INTERVAL 168 HOUR AND w.loaded_at + INTERVAL 168 HOUR
"""
