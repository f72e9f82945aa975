"""DuckDB SQL queries for the final results of the consumer streams."""

from clearway.plans import shared_sql as shared

FLAT_MESSAGES = f"""
WITH {shared.MESSAGES_CTE}
SELECT msg_offset, sent_at, severity, duration, duration_name, lat, lng, epoch_seconds, temperature,
    weather, time_text, estimated_duration, duration_minutes, duration_class, city, street
FROM messages
"""

CURRENT_MARKERS = f"""
WITH {shared.MESSAGES_CTE}
SELECT lat, lng, arg_max(radius, msg_offset) AS radius,
    coalesce({shared.LATEST_COLOUR}, '#9ca3af') AS colour,
    max(msg_offset) AS last_offset, count(*) AS n_messages
FROM messages GROUP BY lat, lng
"""

LATEST_LOG_ENTRIES = f"""
WITH {shared.MESSAGES_CTE}
SELECT row_number() OVER (ORDER BY msg_offset DESC)::INT AS entry_no, msg_offset, level AS severity,
    {shared.severity_name("level")} AS severity_name, duration_text,
    '[' || round({shared.to_decimal("lat")}, 4) || ', '
        || round({shared.to_decimal("lng")}, 4) || ']' AS location_text,
    weather
FROM messages WHERE level IS NOT NULL QUALIFY entry_no <= 50
"""

MESSAGE_LEDGER = f"""
WITH {shared.MESSAGES_CTE}
SELECT msg_offset,
    CASE WHEN lat IS NULL THEN 'dead' WHEN level IS NULL THEN 'resized' ELSE 'logged' END
        AS outcome,
    radius, {shared.severity_colour("level")} AS colour
FROM topic_messages LEFT JOIN messages USING (msg_offset)
"""
