"""DuckDB SQL query for the final result of streaming ingestion."""

from clearway.plans.loading_sql import VALIDATED_LINES_CTE

LOADED_ROWS_BY_MONTH = f"""
WITH {VALIDATED_LINES_CTE}
SELECT date_trunc('month', start_time)::DATE AS month_start, count(*) AS n_rows,
    count(DISTINCT accident_id) AS n_accident_ids, count(*) FILTER (severity >= 3) AS n_severe
FROM checked WHERE verdict = 'accepted' GROUP BY ALL
"""
