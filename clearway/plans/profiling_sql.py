"""DuckDB SQL reference queries for the profiling jobs."""

from clearway.plans import shared_sql as shared
from clearway.sources.schemas import ACCIDENT_SCHEMA


def _column_profile_query(position: int, name: str, type_name: str) -> str:
    is_nan = f"isnan({name})" if type_name == "double" else "false"
    is_empty = f"{name} = ''" if type_name == "string" else "false"
    return f"""
SELECT '{name}' AS column_name, {position} AS column_no, count(*) AS n_rows,
    count(*) - count({name}) AS n_null, count(*) FILTER ({is_nan}) AS n_nan,
    count(*) FILTER ({is_empty}) AS n_empty,
    count(DISTINCT {name}) FILTER (NOT {is_nan}) AS n_distinct
FROM accident_history
"""


COLUMN_PROFILES = "UNION ALL".join(
    _column_profile_query(position, field.name, field.dataType.simpleString())
    for position, field in enumerate(ACCIDENT_SCHEMA, start=1)
)

CATEGORY_COVERAGE = f"""
SELECT column_name, value_rank, category_value, n_rows,
    sum(n_rows) OVER (PARTITION BY column_name ORDER BY value_rank)
        / (SELECT count(*) FROM accident_history) AS coverage
FROM ({shared.ranked_values("accident_history", shared.CATEGORICAL_COLUMNS)})
"""

DURATION_PERCENTILES = f"""
WITH {shared.ACCIDENTS_CTE}
SELECT coalesce(severity, 0) AS severity, count(*) AS n_accidents,
    {shared.percentile("minutes", 25)} AS p25, {shared.percentile("minutes", 50)} AS p50,
    {shared.percentile("minutes", 75)} AS p75, {shared.percentile("minutes", 90)} AS p90,
    {shared.percentile("minutes", 99)} AS p99, max(minutes) AS max_minutes
FROM accidents WHERE minutes > 0 GROUP BY ROLLUP (accidents.severity) HAVING count(*) > 0
"""

DROPPED_ROWS_BY_STATE = f"""
WITH {shared.TRIMMED_CTE},
fates AS (
    SELECT state, CASE WHEN minutes IS NULL THEN 1 WHEN minutes <= 0 THEN 2
        WHEN minutes > (SELECT cut_minutes FROM cut) THEN 3
        WHEN {shared.HAS_MISSING_MEASUREMENT} OR weather_timestamp IS NULL OR state IS NULL
            OR wind_direction IS NULL OR sunrise_sunset IS NULL OR civil_twilight IS NULL THEN 4
        ELSE 5 END AS fate
    FROM accidents
)
SELECT state, count(*) AS n_accidents, count(*) FILTER (fate = 1) AS n_no_duration,
    count(*) FILTER (fate = 2) AS n_not_positive, count(*) FILTER (fate = 3) AS n_trimmed,
    count(*) FILTER (fate = 4) AS n_missing_input, count(*) FILTER (fate = 5) AS n_kept
FROM fates GROUP BY state
"""
