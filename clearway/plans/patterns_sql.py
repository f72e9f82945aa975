"""DuckDB SQL reference queries for the accident pattern jobs."""

from clearway.plans import shared_sql as shared

WEEKLY_GRID = f"""
WITH {shared.ACCIDENTS_CTE},
slotted AS (
    SELECT *, dayofweek(start_time) + 1 AS weekday, hour(start_time) // 6 AS slot
    FROM accidents WHERE start_time IS NOT NULL
)
SELECT coalesce(weekday, -1)::INT AS day_of_week, coalesce(slot, -1)::INT AS time_slot,
    count(*) AS n_accidents, avg((severity IN (3, 4))::INT) AS severe_share,
    count(*) FILTER (minutes > 0) AS n_timed,
    avg((minutes > 60)::INT) FILTER (minutes > 0) AS over_hour_share
FROM slotted GROUP BY CUBE (weekday, slot) HAVING count(*) > 0
"""

IMPACT_BY_WEATHER_AND_STREET = f"""
WITH {shared.ACCIDENTS_CTE},
described AS (
    SELECT street_type, (severity IN (3, 4))::INT AS severe,
        CASE WHEN minutes > 0 THEN minutes END AS blocked,
        (SELECT min(category) FROM weather_categories
            WHERE list_contains(wordings, weather_condition)) AS category
    FROM accidents LEFT JOIN street_profiles USING (street)
)
SELECT category, street_type, count(*) AS n_accidents, avg(severe) AS severe_share,
    avg(severe) / nullif((SELECT avg(severe) FROM described), 0) AS severe_lift,
    {shared.percentile("blocked", 50)} AS median_minutes
FROM described GROUP BY category, street_type
"""

RISK_BY_ROAD_FLAG = """
WITH flags AS (
    SELECT unnest(['amenity', 'bump', 'crossing', 'give_way', 'junction', 'no_exit', 'railway',
        'roundabout', 'station', 'stop_sign', 'traffic_calming', 'traffic_signal', 'turning_loop']
    ) AS flag_name
),
flagged AS (
    SELECT flag_name, coalesce(flag, false) AS is_set, (severity IN (3, 4))::INT AS severe
    FROM accident_history UNPIVOT INCLUDE NULLS (flag FOR flag_name IN (
        amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station,
        stop_sign, traffic_calming, traffic_signal, turning_loop
    ))
)
SELECT flag_name, count(*) FILTER (is_set) AS n_with, count(*) FILTER (NOT is_set) AS n_without,
    avg(severe) FILTER (is_set) AS severe_share_with,
    avg(severe) FILTER (NOT is_set) AS severe_share_without,
    severe_share_with / nullif(severe_share_without, 0) AS relative_risk
FROM flags LEFT JOIN flagged USING (flag_name) GROUP BY flag_name
"""

TOP_STREETS = """
SELECT state, city,
    row_number() OVER (PARTITION BY state, city ORDER BY count(*) DESC, street)::INT AS street_rank,
    street, count(*) AS n_accidents, count(*) FILTER (severity IN (3, 4)) AS n_severe,
    count(*) / sum(count(*)) OVER (PARTITION BY state, city) AS city_share
FROM accident_history WHERE state IS NOT NULL AND city IS NOT NULL AND street IS NOT NULL
GROUP BY state, city, street QUALIFY street_rank <= 5
"""

STATE_MONTHS = """
WITH counted AS (
    SELECT state, date_trunc('month', start_time)::DATE AS month_start, count(*) AS n,
        count(*) FILTER (severity IN (3, 4)) AS severe
    FROM accident_history WHERE state IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT state, unnest(
        generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
    )::DATE AS month_start
    FROM counted GROUP BY state
),
filled AS (
    SELECT state, month_start, coalesce(n, 0) AS n_accidents, coalesce(severe, 0) AS n_severe
    FROM calendar LEFT JOIN counted USING (state, month_start)
)
SELECT *, lag(n_accidents, 12) OVER (PARTITION BY state ORDER BY month_start) AS n_year_before,
    sum(n_severe) OVER last_year / nullif(sum(n_accidents) OVER last_year, 0)
        AS trailing_severe_share
FROM filled WINDOW last_year AS (PARTITION BY state ORDER BY month_start ROWS 11 PRECEDING)
"""

CITY_PEAKS = """
WITH spans AS (
    SELECT state, city, date_trunc('second', start_time) AS opened,
        date_trunc('second', end_time) AS closed
    FROM accident_history WHERE state IS NOT NULL AND city IS NOT NULL AND closed > opened
),
changes AS (
    SELECT state, city, opened AS instant, 1 AS change FROM spans
    UNION ALL SELECT state, city, closed, -1 FROM spans
),
levels AS (
    SELECT *, sum(change) OVER in_time AS n_open,
        epoch(lead(instant) OVER in_time - instant) AS seconds
    FROM changes WINDOW in_time AS (PARTITION BY state, city ORDER BY instant)
)
SELECT state, city, count(*) // 2 AS n_accidents, max(n_open)::BIGINT AS peak_open,
    first(instant ORDER BY n_open DESC, instant) AS peak_at,
    sum(seconds) FILTER (n_open > 0)::BIGINT AS blocked_seconds
FROM levels GROUP BY state, city
"""
