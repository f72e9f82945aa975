"""DuckDB SQL queries for the final results of the report streaming jobs."""

from clearway.plans import shared_sql as shared

QUALITY_BY_HOUR = f"""
WITH {shared.REPORTS_CTE},
copies AS (SELECT event_id, count(*) AS n_copies FROM live_reports GROUP BY event_id)
SELECT date_trunc('hour', received_at) AS hour_start, sum(n_copies)::BIGINT AS n_deliveries,
    count(*) AS n_reports, count(*) FILTER (started IS NULL) AS n_bad_time,
    count(*) FILTER (received_at > started + INTERVAL 60 MINUTE) AS n_late,
    count(*) FILTER ({shared.HAS_MISSING_MEASUREMENT}) AS n_missing_number,
    count(*) FILTER (lat_lo IS NULL) AS n_unknown_city,
    count(*) FILTER (
        NOT ({shared.is_missing("start_lat")} OR {shared.is_missing("start_lng")})
        AND (start_lat NOT BETWEEN lat_lo AND lat_hi OR start_lng NOT BETWEEN lng_lo AND lng_hi)
    ) AS n_outside_box
FROM reports JOIN copies USING (event_id) LEFT JOIN city_profiles USING (city) GROUP BY ALL
"""

TOP_LIVE_VALUES = f"""
WITH {shared.REPORTS_CTE},
named AS (
    SELECT city, street, coalesce(weather_condition, 'NULL') AS weather_condition FROM reports
)
SELECT column_name AS feature_name, value_rank::INT AS value_rank, category_value,
    n_rows AS n_reports, coalesce(list_contains(known_values, category_value), false) AS is_known
FROM ({shared.ranked_values("named", "city, street, weather_condition")})
LEFT JOIN model_inputs ON model_inputs.feature_name = column_name
WHERE value_rank <= CASE column_name WHEN 'weather_condition' THEN 30 ELSE 128 END
"""
