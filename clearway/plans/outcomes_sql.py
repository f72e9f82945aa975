"""DuckDB SQL equivalents of the outcome jobs."""

from clearway.plans import shared_sql as shared

_LATEST_PREDICTIONS_CTE = """latest AS (
    SELECT accident_id, max(prediction) FILTER (model_name = 'severity') AS predicted_severity,
        max(prediction) FILTER (model_name = 'duration') AS duration_class
    FROM (
        SELECT * FROM score_log WHERE prediction IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY accident_id, model_name
            ORDER BY model_version DESC, scored_at DESC, score_id DESC
        ) = 1
    )
    GROUP BY accident_id
)"""

LATEST_SCORES = f"""
WITH {_LATEST_PREDICTIONS_CTE}
SELECT accident_id, city, start_lat, start_lng, predicted_severity,
    {shared.severity_name("predicted_severity")} AS severity_name,
    {shared.severity_colour("predicted_severity")} AS colour, duration_class,
    {shared.duration_class_minutes("duration_class")} AS duration_minutes,
    {shared.duration_name("duration_class")} AS duration_name
FROM latest JOIN accident_history USING (accident_id)
"""

CLEARANCE_TIMES = f"""
WITH {_LATEST_PREDICTIONS_CTE},
factors AS (
    SELECT *, {shared.duration_class_minutes("duration_class")} AS base_minutes,
        {shared.traffic_factor("hour(start_time)")}
            * coalesce(traffic_mult, 1)::DECIMAL(12, 2) AS factor
    FROM latest JOIN accident_history USING (accident_id) LEFT JOIN street_profiles USING (street)
    WHERE start_time IS NOT NULL AND duration_class IS NOT NULL
)
SELECT accident_id, base_minutes, factor::DOUBLE AS traffic_factor,
    floor(base_minutes * factor)::INT AS expected_minutes,
    start_time + to_minutes(expected_minutes) AS expected_end, end_time > expected_end AS overran
FROM factors
"""

MESSAGE_OUTCOMES = f"""
WITH {shared.MESSAGES_CTE}, {shared.ACCIDENTS_CTE}
SELECT msg_offset, accident_id, count(*) OVER (PARTITION BY msg_offset) AS n_candidates,
    m.severity AS predicted_severity, a.severity AS actual_severity,
    m.duration AS predicted_minutes, a.minutes AS actual_minutes
FROM messages m JOIN accidents a ON lat = start_lat AND lng = start_lng
    AND time_text = strftime(start_time, '%Y-%m-%d %H:%M:%S')
QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY accident_id) = 1
"""
