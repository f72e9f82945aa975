"""DuckDB SQL reference queries for the scoring jobs. Trees are traversed with a recursive CTE."""

from clearway.plans import shared_sql as shared

PREPARED_REPORTS_CTE = f"""{shared.REPORTS_CTE},
prepared AS (
    SELECT event_id AS id, * REPLACE (
            {shared.serving_coordinate("start_lat")} AS start_lat,
            {shared.serving_coordinate("start_lng")} AS start_lng,
            coalesce(city, 'Other') AS city, coalesce(street, 'Other') AS street,
            coalesce(weather_condition, 'Other') AS weather_condition
        ),
        hour(started)::INT AS start_hour, (dayofweek(started) + 1)::INT AS day_of_week,
        month(started)::INT AS start_month, hour(started)::INT AS weather_hour,
        month(started)::INT AS weather_day, coalesce(hour(started) // 6, 3)::INT AS time_slot,
        coalesce(junction::INT, 0) AS junction_bin
    FROM reports
)"""

# Builds "vectors" from the "prepared" CTE, which must provide an id and the feature columns.
_VECTORS_CTE = f"""vectors AS (
    SELECT id,
        list(CASE WHEN is_category
            THEN coalesce(list_position(known_values, raw) - 1, len(known_values))
            ELSE TRY_CAST(raw AS DOUBLE) END ORDER BY feature_no) AS features,
        count(*) FILTER (is_category AND list_position(known_values, raw) IS NULL)::INT AS n_unknown
    FROM (
        SELECT id, COLUMNS(* EXCLUDE id)::VARCHAR FROM (SELECT id, {shared.FEATURE_COLUMNS} FROM prepared)
    ) UNPIVOT INCLUDE NULLS (raw FOR feature_name IN ({shared.FEATURE_COLUMNS}))
    JOIN model_inputs USING (feature_name)
    GROUP BY id
    HAVING bool_and(is_category OR NOT {shared.is_missing("TRY_CAST(raw AS DOUBLE)")})
)"""

# Builds "visits" (nodes on each row's decision paths) and "scores" (per model) from "prepared".
SCORES_CTE = f"""{_VECTORS_CTE},
nodes AS (
    SELECT forest_nodes.*, is_category,
        list_transform(class_counts, lambda n: n / list_sum(class_counts)) AS shares
    FROM forest_nodes LEFT JOIN model_inputs USING (feature_no)
),
visits AS (
    SELECT id, root.model_name, root.tree_no, 0::BIGINT AS node_no, NULL::BIGINT AS parent_no
    FROM (
        SELECT id, unnest((
            SELECT list(struct_pack(model_name, tree_no)) FROM forest_nodes WHERE node_no = 0
        )) AS root
        FROM vectors
    )
    UNION ALL
    SELECT id, model_name, tree_no,
        CASE WHEN is_category AND list_contains(split_values, features[feature_no + 1])
            OR NOT is_category AND features[feature_no + 1] <= split_values[1]
            THEN left_no ELSE right_no END,
        node_no
    FROM visits JOIN nodes USING (model_name, tree_no, node_no) JOIN vectors USING (id)
    WHERE left_no <> -1
),
scores AS (
    SELECT *, (list_position(
        list_transform(probability, lambda p: p >= list_max(probability) - 1e-12), true
    ) - 1)::INT AS prediction
    FROM (
        SELECT id, model_name,
            [avg(shares[1]), avg(shares[2]), avg(shares[3]), avg(shares[4]), avg(shares[5])]
                AS probability
        FROM visits JOIN nodes USING (model_name, tree_no, node_no)
        WHERE left_no = -1 GROUP BY id, model_name
    )
)"""

SERVING_FEATURES = f"WITH {PREPARED_REPORTS_CTE} SELECT event_id, {shared.FEATURE_COLUMNS} FROM prepared"

_MISSING_VALUE_CHECKS = ", ".join(
    f"CASE WHEN {shared.is_missing(name)} THEN '{name}' END"
    for name in shared.MEASUREMENT_COLUMNS
)

REJECTED_REPORTS = f"""
WITH {shared.REPORTS_CTE}
SELECT event_id, received_at, start_time, list_sort(list_filter(
    [CASE WHEN started IS NULL THEN 'start_time' END, {_MISSING_VALUE_CHECKS}], lambda name: name IS NOT NULL
)) AS bad_fields
FROM reports WHERE started IS NULL OR {shared.HAS_MISSING_MEASUREMENT}
"""

REPORT_VECTORS = f"""
WITH {PREPARED_REPORTS_CTE}, {_VECTORS_CTE} SELECT id AS event_id, features, n_unknown FROM vectors
"""

REPORT_SCORES = f"""
WITH RECURSIVE {PREPARED_REPORTS_CTE}, {SCORES_CTE}
SELECT id AS event_id, s.prediction AS severity, s.probability AS severity_probability,
    d.prediction AS duration_class, d.probability AS duration_probability
FROM scores s JOIN scores d USING (id)
WHERE s.model_name = 'severity' AND d.model_name = 'duration'
"""

SEVERITY_EXPLANATIONS = f"""
WITH RECURSIVE {PREPARED_REPORTS_CTE}, {SCORES_CTE},
steps AS (
    SELECT id, prediction, probability, parent.feature_no,
        child.shares[prediction + 1] AS share, parent.shares[prediction + 1] AS parent_share
    FROM scores JOIN visits USING (id, model_name)
    JOIN nodes child USING (model_name, tree_no, node_no)
    LEFT JOIN nodes parent ON parent.model_name = child.model_name
        AND parent.tree_no = child.tree_no AND parent.node_no = parent_no
    WHERE scores.model_name = 'severity'
),
paths AS (
    SELECT id, prediction, probability, count(*) FILTER (feature_no IS NULL) AS n_trees,
        avg(share) FILTER (feature_no IS NULL) AS base_share,
        list(struct_pack(feature_no, credit := share - parent_share)) AS credits
    FROM steps GROUP BY ALL
)
SELECT id AS event_id, prediction AS severity, base_share,
    list_transform(list_transform(range(21), lambda input: list_sum(list_transform(
        credits, lambda step: CASE WHEN step.feature_no = input THEN step.credit ELSE 0 END
    )) / n_trees), lambda part: CASE WHEN abs(part) > 1e-12 THEN part ELSE 0 END) AS contributions,
    probability[prediction + 1] AS final_share
FROM paths
"""

BACKTEST_BY_YEAR = f"""
WITH RECURSIVE {shared.ACCIDENTS_CTE},
prepared AS (
    SELECT accident_id AS id, * REPLACE (
        coalesce(city, 'Other') AS city, coalesce(street, 'Other') AS street,
        coalesce(weather_condition, 'Other') AS weather_condition
    )
    FROM ({shared.with_history_features("accidents")})
),
{SCORES_CTE},
cases AS (
    SELECT model_name, year(start_time)::INT AS start_year, prediction,
        CASE model_name WHEN 'severity' THEN severity
            ELSE {shared.duration_class("minutes")} END AS label
    FROM scores JOIN prepared USING (id)
)
SELECT model_name, start_year, count(*) AS n_scored,
    count(*) FILTER (prediction = label) AS n_correct,
    count(*) FILTER (prediction < label) AS n_under, n_correct / n_scored AS accuracy
FROM cases WHERE label IS NOT NULL GROUP BY model_name, start_year
"""
