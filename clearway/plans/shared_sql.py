"""DuckDB SQL fragments for logic shared across jobs.

The SQL is deliberately simple and independent of the Spark code, so the two can be cross-checked.
Constants ending in ``_CTE`` are common table expressions for use in a WITH clause.
"""


def is_missing(number: str) -> str:
    return f"({number} IS NULL OR isnan({number}))"


def to_decimal(number: str) -> str:
    """Cast a double to a decimal via its shortest string representation."""
    return f"TRY_CAST(CAST({number} AS VARCHAR) AS DECIMAL(34, 20))"


def round_half_even(decimal: str) -> str:
    """Round a decimal to one place using half-even rounding and cast it to a double."""
    return f"""CAST(CASE WHEN abs({decimal}) % 0.2 = 0.05 THEN trunc({decimal}, 1)
        ELSE round({decimal}, 1) END AS DOUBLE)"""


def training_coordinate(degrees: str) -> str:
    return f"coalesce(CAST(round({to_decimal(degrees)}, 1) AS DOUBLE), {degrees})"


def serving_coordinate(degrees: str) -> str:
    return f"coalesce({round_half_even(to_decimal(degrees))}, {degrees})"


def duration_class(minutes: str) -> str:
    return f"""CASE WHEN {minutes} > 180 THEN 4 WHEN {minutes} > 60 THEN 3
        WHEN {minutes} > 15 THEN 2 WHEN {minutes} > 5 THEN 1 WHEN {minutes} > 0 THEN 0 END"""


def duration_name(class_index: str) -> str:
    return f"""CASE WHEN {class_index} = 0 THEN 'Very Short' WHEN {class_index} = 1 THEN 'Short'
        WHEN {class_index} = 2 THEN 'Medium' WHEN {class_index} = 3 THEN 'Long'
        WHEN {class_index} IS NOT NULL THEN 'Very Long' END"""


def duration_class_minutes(class_index: str) -> str:
    return f"""CASE WHEN {class_index} = 0 THEN 5 WHEN {class_index} = 1 THEN 15
        WHEN {class_index} = 2 THEN 60 WHEN {class_index} = 3 THEN 180
        WHEN {class_index} IS NOT NULL THEN 360 END"""


def severity_name(level: str) -> str:
    return f"""CASE {level} WHEN 1 THEN 'Minor' WHEN 2 THEN 'Moderate'
        WHEN 3 THEN 'Severe' WHEN 4 THEN 'Fatal' END"""


def severity_colour(level: str) -> str:
    return f"""CASE {level} WHEN 1 THEN '#22c55e' WHEN 2 THEN '#facc15'
        WHEN 3 THEN '#f97316' WHEN 4 THEN '#dc2626' END"""


def traffic_factor(hour: str) -> str:
    return f"""CASE WHEN {hour} BETWEEN 7 AND 9 THEN 1.3 WHEN {hour} BETWEEN 5 AND 15 THEN 1.0
        WHEN {hour} BETWEEN 16 AND 18 THEN 1.5 WHEN {hour} BETWEEN 19 AND 21 THEN 1.1
        WHEN {hour} IS NOT NULL THEN 0.8 END"""


def percentile(value: str, percent: int) -> str:
    """Build a nearest-rank percentile aggregate: rank ceil(percent * n / 100), ignoring nulls."""
    sorted_values = f"list({value} ORDER BY {value} NULLS LAST)"
    return f"({sorted_values})[({percent} * count({value}) + 99) // 100]"


def ranked_values(table: str, columns: str) -> str:
    """Build a query for the count and frequency rank of each value in the given string columns."""
    return f"""SELECT column_name, category_value, count(*) AS n_rows,
            row_number() OVER (
                PARTITION BY column_name ORDER BY count(*) DESC, category_value NULLS FIRST
            ) AS value_rank
        FROM (SELECT {columns} FROM {table})
            UNPIVOT INCLUDE NULLS (category_value FOR column_name IN ({columns}))
        GROUP BY column_name, category_value"""


def _json_number(path: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(json_extract_string(doc, '$.{path}') AS DOUBLE) + 0.0 END"""


def _json_integer(path: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(json_extract_string(doc, '$.{path}') AS INTEGER) END"""


def _json_text(path: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR'
        THEN json_extract_string(doc, '$.{path}') END"""


FEATURE_COLUMNS = """start_lat, start_lng, state, temperature_f, humidity_pct, pressure_in, visibility_mi,
    wind_direction, wind_speed_mph, sunrise_sunset, civil_twilight, start_hour, day_of_week,
    start_month, weather_hour, weather_day, time_slot, city, street, junction_bin,
    weather_condition"""
CATEGORICAL_COLUMNS = """state, city, street, weather_condition, wind_direction, sunrise_sunset,
    civil_twilight"""
MEASUREMENT_COLUMNS = (
    "start_lat",
    "start_lng",
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
)
HAS_MISSING_MEASUREMENT = "(" + " OR ".join(map(is_missing, MEASUREMENT_COLUMNS)) + ")"

ACCIDENTS_CTE = """accidents AS (
    SELECT *, (epoch(date_trunc('second', end_time)) - epoch(date_trunc('second', start_time)))
        / 60 AS minutes
    FROM accident_history
)"""

TRIMMED_CTE = f"""{ACCIDENTS_CTE},
cut AS (SELECT {percentile("minutes", 99)} AS cut_minutes FROM accidents WHERE minutes > 0),
trimmed AS (
    SELECT * REPLACE (coalesce(weather_condition, 'NULL') AS weather_condition)
    FROM accidents WHERE minutes > 0 AND minutes <= (SELECT cut_minutes FROM cut)
)"""

VOCABULARY_CTE = f"""{TRIMMED_CTE},
vocabulary AS (
    SELECT * FROM ({ranked_values("trimmed", "city, street, weather_condition")})
    WHERE value_rank <= CASE column_name WHEN 'weather_condition' THEN 30 ELSE 128 END
)"""


def collapse_rare_category(column: str, value: str | None = None) -> str:
    """Replace a column's values with 'Other' unless they are in the ``vocabulary`` table."""
    vocab_query = (
        f"SELECT category_value FROM vocabulary WHERE column_name = '{column}'"
    )
    return f"CASE WHEN {value or column} IN ({vocab_query}) THEN {value or column} ELSE 'Other' END"


def with_history_features(table: str) -> str:
    return f"""SELECT * REPLACE (
            {training_coordinate("start_lat")} AS start_lat,
            {training_coordinate("start_lng")} AS start_lng
        ),
        hour(start_time)::INT AS start_hour, (dayofweek(start_time) + 1)::INT AS day_of_week,
        month(start_time)::INT AS start_month, hour(weather_timestamp)::INT AS weather_hour,
        month(weather_timestamp)::INT AS weather_day,
        coalesce(hour(start_time) // 6, 3)::INT AS time_slot,
        coalesce(junction::INT, 0) AS junction_bin
    FROM {table}"""


TRAINING_CTE = f"""{VOCABULARY_CTE},
training AS (
    SELECT * REPLACE (
            {collapse_rare_category("city")} AS city, {collapse_rare_category("street")} AS street,
            {collapse_rare_category("weather_condition")} AS weather_condition
        ),
        {duration_class("minutes")} AS duration_class
    FROM ({with_history_features("trimmed")})
    WHERE NOT {HAS_MISSING_MEASUREMENT} AND weather_hour IS NOT NULL AND state IS NOT NULL
        AND wind_direction IS NOT NULL AND sunrise_sunset IS NOT NULL
        AND civil_twilight IS NOT NULL
)"""

REPORTS_CTE = """reports AS (
    SELECT *, CASE WHEN strftime(try_strptime(start_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
        = start_time THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS started
    FROM (SELECT DISTINCT * FROM live_reports)
)"""

LABELLED_SCORES_CTE = f"""{ACCIDENTS_CTE},
cases AS (
    SELECT *, CASE model_name WHEN 'severity' THEN severity
        WHEN 'duration' THEN {duration_class("minutes")} END AS label
    FROM (SELECT DISTINCT * FROM score_log) JOIN accidents USING (accident_id)
    WHERE prediction IS NOT NULL AND label IS NOT NULL
)"""

MESSAGES_CTE = f"""parsed AS (
    SELECT *, {_json_number("severity")} AS severity, {_json_integer("duration")} AS duration,
        {_json_text("duration_name")} AS duration_name,
        {_json_number("location.lat")} AS lat, {_json_number("location.lng")} AS lng,
        {_json_number("timestamp")} AS epoch_seconds,
        {_json_number("details.temperature")} AS temperature,
        {_json_text("details.weather")} AS weather, {_json_text("details.time")} AS time_text,
        {_json_text("details.estimated_duration")} AS estimated_duration,
        {_json_text("details.duration_minutes")} AS duration_minutes,
        {_json_integer("details.duration_class")} AS duration_class,
        {_json_text("details.city")} AS city, {_json_text("details.street")} AS street
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM topic_messages)
),
messages AS (
    SELECT *,
        CASE WHEN severity >= 0.5 AND severity < 4.5 THEN floor(severity + 0.5)::INT END AS level,
        CASE coalesce(duration_name, '') WHEN 'Very Short' THEN 6 WHEN '' THEN 10
            WHEN 'Medium' THEN 10 WHEN 'Long' THEN 12 WHEN 'Very Long' THEN 16 ELSE 8 END AS radius,
        coalesce(nullif(duration_name, ''), estimated_duration) AS duration_text
    FROM parsed WHERE lat IS NOT NULL AND lng IS NOT NULL
)"""

LATEST_COLOUR = severity_colour("arg_max(level, msg_offset) FILTER (level IS NOT NULL)")
