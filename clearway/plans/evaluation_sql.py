"""DuckDB SQL equivalents of the evaluation jobs."""

from clearway.plans.shared_sql import LABELLED_SCORES_CTE

METRICS_BY_VERSION = f"""
WITH {LABELLED_SCORES_CTE},
labelled AS (
    SELECT model_name, model_version, label AS class_no, count(*) AS support,
        count(*) FILTER (prediction = label) AS correct
    FROM cases GROUP BY ALL
),
predicted AS (
    SELECT model_name, model_version, prediction AS class_no, count(*) AS guesses
    FROM cases GROUP BY ALL
),
classes AS (
    SELECT *, coalesce(correct / guesses, 0) AS p, correct / support AS r
    FROM labelled LEFT JOIN predicted USING (model_name, model_version, class_no)
)
SELECT model_name, model_version, sum(support)::BIGINT AS n_cases,
    sum(correct) / n_cases AS accuracy, sum(support * p) / n_cases AS weighted_precision,
    sum(support * r) / n_cases AS weighted_recall,
    sum(CASE WHEN p + r > 0 THEN support * 2 * p * r / (p + r) ELSE 0 END) / n_cases AS weighted_f1
FROM classes GROUP BY model_name, model_version
"""

CONFUSION_CELLS = f"""
WITH {LABELLED_SCORES_CTE}
SELECT model_name, model_version, label, prediction, count(*) AS n_cases,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, model_version, label)
        AS share_of_label,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, model_version, prediction)
        AS share_of_prediction
FROM cases GROUP BY model_name, model_version, label, prediction
"""

SEGMENT_ACCURACY = f"""
WITH {LABELLED_SCORES_CTE}
SELECT model_name, model_version, segment_name, segment_value, count(*) AS n_cases,
    avg((prediction = label)::INT) AS accuracy, avg((prediction < label)::INT) AS under_share,
    list_max(map_values(histogram(label))) / count(*) AS majority_share
FROM cases UNPIVOT INCLUDE NULLS (
    segment_value FOR segment_name IN (state, city, weather_condition, sunrise_sunset)
)
GROUP BY ALL
"""

CALIBRATION_BINS = f"""
WITH {LABELLED_SCORES_CTE}
SELECT model_name, model_version, least(floor(list_max(probability) * 10), 9)::INT AS bin_no,
    count(*) AS n_cases, avg(list_max(probability)) AS mean_confidence,
    avg((prediction = label)::INT) AS accuracy
FROM cases WHERE probability IS NOT NULL GROUP BY ALL
"""

# Compute AUC from the rank-sum form of the Mann-Whitney statistic, using mean ranks for ties.
AUC_BY_CLASS = f"""
WITH {LABELLED_SCORES_CTE},
scores AS (
    SELECT model_name, model_version, label, unnest(probability) AS score,
        (generate_subscripts(probability, 1) - 1)::INT AS class_no
    FROM cases
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank FROM scores
    WINDOW by_score AS (PARTITION BY model_name, model_version, class_no ORDER BY score)
)
SELECT model_name, model_version, class_no, count(*) FILTER (label = class_no) AS n_positive,
    count(*) FILTER (label <> class_no) AS n_negative,
    (sum(mean_rank) FILTER (label = class_no) - n_positive * (n_positive + 1) / 2)
        / (n_positive * n_negative) AS auc
FROM ranked GROUP BY model_name, model_version, class_no HAVING n_positive > 0 AND n_negative > 0
"""

VERSIONS_HEAD_TO_HEAD = f"""
WITH {LABELLED_SCORES_CTE},
latest AS (
    SELECT model_name, model_version, accident_id, prediction, prediction = label AS is_right
    FROM cases
    QUALIFY row_number() OVER (
        PARTITION BY accident_id, model_name, model_version ORDER BY scored_at DESC, score_id DESC
    ) = 1
)
SELECT model_name, a.model_version AS old_version, b.model_version AS new_version,
    count(*) AS n_accidents, count(*) FILTER (a.is_right AND b.is_right) AS n_both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_old_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS n_only_new_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS n_both_wrong,
    count(*) FILTER (a.prediction = b.prediction) AS n_agree
FROM latest a JOIN latest b USING (model_name, accident_id)
WHERE a.model_version < b.model_version GROUP BY ALL
"""
