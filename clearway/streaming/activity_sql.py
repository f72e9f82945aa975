"""DuckDB SQL queries for the final results of the activity streams."""

from clearway.plans.shared_sql import MESSAGES_CTE, LATEST_COLOUR

COUNTS_BY_HOUR_AND_CITY = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', sent_at) AS hour_start, city, count(*) AS n_messages,
    count(*) FILTER (level >= 3) AS n_severe, avg(duration) AS mean_minutes
FROM (SELECT DISTINCT sent_at, payload, city, level, duration FROM messages) GROUP BY ALL
"""

EPISODES = f"""
WITH {MESSAGES_CTE},
gaps AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY lat, lng ORDER BY sent_at) AS gap
    FROM messages
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY lat, lng ORDER BY sent_at) AS episode
    FROM gaps
)
SELECT lat, lng, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS n_messages,
    max(level) AS worst_severity
FROM numbered GROUP BY lat, lng, episode
"""

MARKERS_OF_LAST_DAY = f"""
WITH {MESSAGES_CTE}
SELECT lat, lng, arg_max(radius, msg_offset) AS radius,
    coalesce({LATEST_COLOUR}, '#9ca3af') AS colour, max(msg_offset) AS last_offset,
    max(sent_at) + INTERVAL 24 HOUR AS expires_at
FROM messages WHERE sent_at > (SELECT max(sent_at) FROM messages) - INTERVAL 24 HOUR
GROUP BY lat, lng
"""
