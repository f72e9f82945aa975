"""DuckDB SQL queries for the final results of the score streaming jobs."""

from clearway.plans.shared_sql import LABELLED_SCORES_CTE

PAIRED_SCORES = """
WITH entries AS (SELECT DISTINCT * FROM score_log WHERE prediction IS NOT NULL)
SELECT coalesce(s.accident_id, d.accident_id) AS accident_id,
    coalesce(s.model_version, d.model_version) AS model_version,
    s.score_id AS severity_score_id, d.score_id AS duration_score_id,
    s.prediction AS severity, d.prediction AS duration_class
FROM (SELECT * FROM entries WHERE model_name = 'severity') s
FULL JOIN (SELECT * FROM entries WHERE model_name = 'duration') d
    ON s.accident_id = d.accident_id AND s.model_version = d.model_version
    AND d.scored_at BETWEEN s.scored_at - INTERVAL 1 HOUR AND s.scored_at + INTERVAL 1 HOUR
"""

ACCURACY_BY_MONTH = f"""
WITH {LABELLED_SCORES_CTE},
months AS (
    SELECT model_name, date_trunc('month', scored_at)::DATE AS month_start, count(*) AS n_cases,
        count(*) FILTER (prediction = label) AS n_correct
    FROM cases GROUP BY ALL
)
SELECT *, sum(n_correct) OVER so_far / sum(n_cases) OVER so_far AS running_accuracy
FROM months WINDOW so_far AS (PARTITION BY model_name ORDER BY month_start)
"""
