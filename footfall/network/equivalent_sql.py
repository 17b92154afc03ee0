"""Brute-force reference SQL for the nearest-spot search. The tests run it on DuckDB."""

from footfall.network import INDOOR, OUTDOOR

NEAREST_INDOOR = f"""
WITH points AS (
    SELECT DISTINCT spot_name, longitude, latitude, indoor_flag FROM spots
    WHERE spot_name IS NOT NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)
), candidates AS (
    SELECT o.spot_name, o.longitude, o.latitude, i.spot_name AS candidate, 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(i.latitude - o.latitude) / 2), 2)
        + cos(radians(o.latitude)) * cos(radians(i.latitude)) * pow(sin(radians(i.longitude - o.longitude) / 2), 2)
    ))) AS km
    FROM points o JOIN points i ON o.spot_name <> i.spot_name
    WHERE o.indoor_flag = '{OUTDOOR}' AND i.indoor_flag = '{INDOOR}' AND km <= 5
)
SELECT spot_name, longitude, latitude, first(candidate ORDER BY round(km, 6), candidate) AS indoor_name,
    first(km ORDER BY round(km, 6), candidate, km) AS distance_km, count(DISTINCT candidate) AS indoor_count
FROM points LEFT JOIN candidates USING (spot_name, longitude, latitude)
WHERE indoor_flag = '{OUTDOOR}' GROUP BY ALL
"""
