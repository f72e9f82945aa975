"""DuckDB SQL equivalents of the monitoring jobs."""

from clearway.plans import shared_sql as shared
from clearway.plans.scoring_sql import PREPARED_REPORTS_CTE, SCORES_CTE

SKEW_BY_INPUT = f"""
WITH {shared.TRAINING_CTE},
counts AS (
    SELECT count(*) AS n_rows,
        count(*) FILTER (t.start_lat <> {shared.serving_coordinate("raw.start_lat")}) AS start_lat,
        count(*) FILTER (t.start_lng <> {shared.serving_coordinate("raw.start_lng")}) AS start_lng,
        count(*) FILTER (t.weather_hour <> hour(raw.start_time)) AS weather_hour,
        count(*) FILTER (t.weather_day <> month(raw.start_time)) AS weather_day,
        count(*) FILTER (t.city <> coalesce(raw.city, 'Other')) AS city,
        count(*) FILTER (t.street <> coalesce(raw.street, 'Other')) AS street,
        count(*) FILTER (t.weather_condition <> coalesce(raw.weather_condition, 'Other'))
            AS weather_condition
    FROM training t JOIN accident_history raw USING (accident_id)
)
SELECT feature_name, n_rows, n_different, n_different / nullif(n_rows, 0) AS different_share
FROM counts UNPIVOT (n_different FOR feature_name IN (COLUMNS(* EXCLUDE n_rows)))
"""

UNSEEN_VALUES_BY_DAY = f"""
WITH {shared.REPORTS_CTE},
counts AS (
    SELECT received_at::DATE AS received_date, feature_name, raw,
        NOT list_contains(known_values, raw) AS is_unseen, count(*) AS n
    FROM reports UNPIVOT INCLUDE NULLS (raw FOR feature_name IN ({shared.CATEGORICAL_COLUMNS}))
    JOIN model_inputs USING (feature_name) WHERE is_category GROUP BY ALL
)
SELECT received_date, feature_name, sum(n)::BIGINT AS n_reports,
    coalesce(sum(n) FILTER (raw IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (is_unseen), 0)::BIGINT AS n_unseen,
    count(*) FILTER (is_unseen) AS n_unseen_values,
    first(raw ORDER BY n DESC, raw) FILTER (is_unseen) AS top_unseen
FROM counts GROUP BY ALL
"""

_READINGS = "temperature_f, humidity_pct, pressure_in, visibility_mi, wind_speed_mph"
_DECILES = ", ".join(shared.percentile("reading", 10 * k) for k in range(1, 10))

STABILITY_BY_BIN = f"""
WITH {shared.REPORTS_CTE},
readings AS (
    SELECT * FROM (
        SELECT false AS is_live, {_READINGS} FROM accident_history
        UNION ALL SELECT true, {_READINGS} FROM reports
    ) UNPIVOT INCLUDE NULLS (reading FOR feature_name IN ({_READINGS}))
),
deciles AS (
    SELECT feature_name, list_distinct([{_DECILES}]) AS edges FROM readings
    WHERE NOT is_live AND NOT {shared.is_missing("reading")} GROUP BY ALL
),
bins AS (
    SELECT feature_name, CASE WHEN {shared.is_missing("reading")} THEN -1
        ELSE coalesce(len(list_filter(edges, lambda edge: edge < reading)), 0) END::INT AS bin_no,
        count(*) FILTER (NOT is_live) AS n_history, count(*) FILTER (is_live) AS n_live
    FROM readings LEFT JOIN deciles USING (feature_name) GROUP BY ALL
),
shares AS (
    SELECT *,
        greatest(n_history / nullif((SELECT count(*) FROM accident_history), 0), 0.0001) AS p,
        greatest(n_live / nullif((SELECT count(*) FROM reports), 0), 0.0001) AS q
    FROM bins
)
SELECT feature_name, bin_no, n_history, n_live, (q - p) * ln(q / p) AS psi_term,
    sum((q - p) * ln(q / p)) OVER (PARTITION BY feature_name) AS psi
FROM shares
"""


def _collapse_unseen_category(column: str, value: str) -> str:
    vocabulary = (
        f"SELECT unnest(known_values) FROM model_inputs WHERE feature_name = '{column}'"
    )
    return (
        f"CASE WHEN {value} IN ({vocabulary}) THEN {value} ELSE 'Other' END AS {column}"
    )


_TRAINING_ALIGNED_CTE = f"""{shared.REPORTS_CTE},
accidents AS (
    SELECT started AS weather_timestamp, * REPLACE (
        started AS start_time,
        {_collapse_unseen_category("city", "city")}, {_collapse_unseen_category("street", "street")},
        {_collapse_unseen_category("weather_condition", "coalesce(weather_condition, 'NULL')")}
    )
    FROM reports
),
prepared AS (SELECT event_id AS id, * FROM ({shared.with_history_features("accidents")}))"""

SERVED_AND_ALIGNED_CLASSES = f"""
SELECT model_name, served.prediction AS served_class, aligned.prediction AS aligned_class,
    count(*) AS n_reports
FROM (WITH RECURSIVE {PREPARED_REPORTS_CTE}, {SCORES_CTE} FROM scores) served
JOIN (WITH RECURSIVE {_TRAINING_ALIGNED_CTE}, {SCORES_CTE} FROM scores) aligned
    USING (id, model_name)
GROUP BY ALL
"""
