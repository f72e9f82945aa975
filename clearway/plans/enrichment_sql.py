"""DuckDB reference queries for the enrichment jobs."""

from clearway.plans import shared_sql as shared

HOUR_CONDITIONS = f"""
WITH {shared.REPORTS_CTE}
SELECT event_id, hour(started)::INT AS start_hour,
    CASE WHEN start_hour BETWEEN 5 AND 6 THEN 'Dawn' WHEN start_hour BETWEEN 7 AND 18 THEN 'Day'
        WHEN start_hour BETWEEN 19 AND 21 THEN 'Dusk'
        WHEN start_hour IS NOT NULL THEN 'Night' END AS twilight,
    {shared.traffic_factor("start_hour")}::DOUBLE AS traffic_factor,
    CASE WHEN start_hour BETWEEN 5 AND 9 THEN 1.2 WHEN start_hour BETWEEN 10 AND 15 THEN 1.0
        WHEN start_hour BETWEEN 16 AND 18 THEN 1.3
        WHEN start_hour IS NOT NULL THEN 1.1 END::DOUBLE AS risk_factor,
    CASE WHEN start_hour BETWEEN 6 AND 19 THEN 'Day'
        WHEN start_hour IS NOT NULL THEN 'Night' END AS day_night
FROM reports
"""

STREET_TRAFFIC = f"""
WITH {shared.REPORTS_CTE}
SELECT event_id, street_type, traffic_mult,
    {shared.traffic_factor("hour(started)")}::DOUBLE AS hour_factor,
    hour_factor * traffic_mult AS combined_factor
FROM reports LEFT JOIN street_profiles USING (street)
"""

WEATHER_HAZARDS = f"""
WITH {shared.REPORTS_CTE}
SELECT event_id,
    weather_condition LIKE '%Rain%' OR weather_condition LIKE '%Storm%' AS is_wet,
    weather_condition LIKE '%Rain%' OR weather_condition LIKE '%Fog%' AS is_humid,
    CASE WHEN weather_condition IN ('Fog', 'Heavy Rain', 'Snow') THEN 'low'
        WHEN weather_condition IN ('Light Rain', 'Light Snow', 'Mist') THEN 'reduced'
        WHEN weather_condition IS NOT NULL THEN 'normal' END AS visibility_level,
    {shared.round_half_even("chill")} AS wind_chill_estimate
FROM (
    SELECT *, {shared.to_decimal("temperature_f")}
        - 0.7 * {shared.to_decimal("wind_speed_mph")} AS chill
    FROM reports
)
"""

CITY_CHECKS = f"""
SELECT accident_id, a.city, p.city IS NOT NULL AS has_profile, p.state AS profile_state,
    temp_lo, temp_hi, a.state = p.state AS state_matches,
    CASE WHEN NOT ({shared.is_missing("start_lat")} OR {shared.is_missing("start_lng")})
        THEN start_lat BETWEEN lat_lo AND lat_hi AND start_lng BETWEEN lng_lo AND lng_hi
        END AS in_box
FROM accident_history a LEFT JOIN city_profiles p ON a.city = p.city
"""

TEMPERATURE_VERDICTS = f"""
SELECT accident_id, temperature_f,
    CASE WHEN hour(start_time) BETWEEN 6 AND 20 THEN temp_lo
        WHEN start_time IS NOT NULL THEN temp_lo - 10 END AS allowed_lo,
    CASE WHEN hour(start_time) BETWEEN 6 AND 20 THEN temp_hi
        WHEN start_time IS NOT NULL THEN temp_hi - 15 END AS allowed_hi,
    CASE WHEN allowed_lo IS NULL OR {shared.is_missing("temperature_f")} THEN 'unknown'
        WHEN temperature_f < allowed_lo THEN 'too_cold'
        WHEN temperature_f > allowed_hi THEN 'too_hot' ELSE 'plausible' END AS verdict
FROM accident_history LEFT JOIN city_profiles USING (city)
"""

WEATHER_CATEGORIES = """
SELECT accident_id, weather_condition, min(category) AS category,
    count(category)::INT AS n_categories
FROM accident_history LEFT JOIN weather_categories ON list_contains(wordings, weather_condition)
GROUP BY accident_id, weather_condition
"""

LOCATED_CITIES = """
SELECT accident_id, count(p.city)::INT AS n_boxes,
    first(p.city ORDER BY p.city IS DISTINCT FROM a.city, p.city) AS located_city,
    first(p.state ORDER BY p.city IS DISTINCT FROM a.city, p.city) AS located_state,
    coalesce(bool_or(p.city = a.city), false) AS same_as_reported
FROM accident_history a LEFT JOIN city_profiles p
    ON start_lat BETWEEN lat_lo AND lat_hi AND start_lng BETWEEN lng_lo AND lng_hi
GROUP BY accident_id
"""
