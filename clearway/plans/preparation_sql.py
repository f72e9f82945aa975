"""DuckDB SQL reference queries for the data preparation jobs."""

from clearway.plans import shared_sql as shared

HISTORY_FEATURES = f"""
WITH {shared.ACCIDENTS_CTE}
SELECT accident_id, severity, minutes AS duration_minutes, {shared.FEATURE_COLUMNS},
    coalesce(crossing::INT, 0) AS crossing_bin,
    coalesce(traffic_signal::INT, 0) AS traffic_signal_bin
FROM ({shared.with_history_features("accidents")})
"""

DURATION_LABELS = f"""
WITH {shared.TRIMMED_CTE}
SELECT accident_id, minutes AS duration_minutes,
    {shared.duration_class("minutes")} AS duration_class,
    {shared.duration_name("duration_class")} AS duration_name,
    (SELECT cut_minutes FROM cut) AS cut_minutes
FROM trimmed
"""

HISTORY_VOCABULARY = f"""
WITH {shared.VOCABULARY_CTE}
SELECT column_name, value_rank::INT AS value_rank, category_value, n_rows FROM vocabulary
"""

REPORTS_IN_HISTORY_VOCABULARY = f"""
WITH {shared.VOCABULARY_CTE}, {shared.REPORTS_CTE}
SELECT event_id, {shared.collapse_rare_category("city")} AS city_cleaned,
    {shared.collapse_rare_category("street")} AS street_cleaned,
    {shared.collapse_rare_category("weather_condition", "coalesce(weather_condition, 'NULL')")}
        AS weather_cleaned
FROM reports
"""

REPORTS_IN_OWN_VOCABULARY = f"""
WITH {shared.REPORTS_CTE},
vocabulary AS (
    SELECT * FROM ({shared.ranked_values("reports", "city, street, weather_condition")})
    WHERE value_rank <= 128
)
SELECT event_id, {shared.collapse_rare_category("city")} AS city_cleaned,
    {shared.collapse_rare_category("street")} AS street_cleaned,
    {shared.collapse_rare_category("weather_condition")} AS weather_cleaned
FROM reports
"""

TRAINING_TABLE = f"""
WITH {shared.TRAINING_CTE}
SELECT accident_id, {shared.FEATURE_COLUMNS}, duration_class, severity FROM training
"""

CATEGORY_INDEXES = f"""
WITH {shared.TRAINING_CTE},
ranked AS ({shared.ranked_values("training", shared.CATEGORICAL_COLUMNS)}),
names AS (SELECT unnest(regexp_extract_all('{shared.CATEGORICAL_COLUMNS}', '[a-z_]+')) AS column_name)
SELECT column_name, (value_rank - 1)::INT AS value_index, category_value, n_rows FROM ranked
UNION ALL
SELECT column_name, count(n_rows)::INT, NULL, 0
FROM names LEFT JOIN ranked USING (column_name) GROUP BY column_name
"""
