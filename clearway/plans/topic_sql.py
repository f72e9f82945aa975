"""DuckDB SQL equivalents of the topic batch jobs."""

from clearway.plans import shared_sql as shared

DEAD_LETTERS = rf"""
WITH {shared.MESSAGES_CTE}
SELECT msg_offset, sent_at, payload,
    CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object' ELSE 'no_location' END AS reason
FROM parsed WHERE lat IS NULL OR lng IS NULL
"""

DELIVERY_BY_DAY = """
WITH deliveries AS (
    SELECT sent_at::DATE AS sent_date,
        row_number() OVER (PARTITION BY sent_at, payload ORDER BY msg_offset) > 1 AS is_resent,
        epoch_us(max(sent_at) OVER (ORDER BY msg_offset)) - epoch_us(sent_at) AS lag_us
    FROM topic_messages
)
SELECT sent_date, count(*) AS n_messages, count(*) FILTER (is_resent) AS n_resent,
    count(*) FILTER (lag_us > 0) AS n_out_of_order,
    count(*) FILTER (lag_us > 3600000000) AS n_over_an_hour, max(lag_us) // 1000 AS max_lag_ms
FROM deliveries GROUP BY sent_date
"""

MERGED_MARKERS = f"""
WITH {shared.MESSAGES_CTE},
news AS (
    SELECT lat, lng, arg_max(radius, msg_offset) AS radius, {shared.LATEST_COLOUR} AS colour,
        arg_max(sent_at, msg_offset) AS updated_at
    FROM messages GROUP BY lat, lng
)
SELECT lat, lng, coalesce(news.radius, map_markers.radius) AS radius,
    coalesce(news.colour, map_markers.colour, '#9ca3af') AS colour,
    coalesce(news.updated_at, map_markers.updated_at) AS updated_at,
    CASE WHEN news.radius IS NULL THEN 'kept' WHEN map_markers.radius IS NULL THEN 'inserted'
        ELSE 'updated' END AS merge_action
FROM map_markers FULL JOIN news USING (lat, lng)
"""

CURRENT_POPUPS = f"""
WITH {shared.MESSAGES_CTE}
SELECT lat, lng, msg_offset,
    {shared.severity_name("level")} || ' (' || level || ')' AS severity_text, duration_text,
    coalesce(city, 'Unknown') || ', ' || coalesce(street, 'Unknown') AS place_text,
    weather, temperature, time_text
FROM messages WHERE level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY msg_offset DESC) = 1
"""

MARKERS_BY_TILE = f"""
WITH {shared.MESSAGES_CTE},
markers AS (
    SELECT lat, lng, arg_max(radius, msg_offset) AS radius,
        arg_max(level, msg_offset) FILTER (level IS NOT NULL) AS level,
        radians(least(greatest(lat, -85.05), 85.05)) AS angle
    FROM messages WHERE abs(lat) <= 90 AND abs(lng) <= 180 GROUP BY lat, lng
)
SELECT zoom, least(floor((lng + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_x,
    floor((1 - ln(tan(angle) + 1 / cos(angle)) / pi()) / 2 * 2 ** zoom)::INT AS tile_y,
    avg(lat) AS lat, avg(lng) AS lng, count(*) AS n_markers,
    count(*) FILTER (level >= 3) AS n_severe, max(radius) AS radius,
    coalesce({shared.severity_colour("max(level)")}, '#9ca3af') AS colour
FROM (SELECT *, unnest([4, 6, 8, 10, 12]) AS zoom FROM markers) GROUP BY zoom, tile_x, tile_y
"""

SEVERITY_RUNS = f"""
WITH {shared.MESSAGES_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY lat, lng ORDER BY msg_offset)
        - row_number() OVER (PARTITION BY lat, lng, level ORDER BY msg_offset) AS run
    FROM messages WHERE level IS NOT NULL
),
runs AS (
    SELECT lat, lng, level, min(msg_offset) AS from_offset, count(*) AS n_messages
    FROM numbered GROUP BY lat, lng, level, run
)
SELECT from_offset, lat, lng, lead(from_offset) OVER in_order AS to_offset, level AS severity,
    lag(level) OVER in_order AS previous_severity, n_messages
FROM runs WINDOW in_order AS (PARTITION BY lat, lng ORDER BY from_offset)
"""

COMPACTED_TOPIC = f"""
WITH {shared.MESSAGES_CTE},
roles AS (
    SELECT msg_offset, level IS NOT NULL AS is_rated,
        msg_offset = max(msg_offset) OVER (PARTITION BY lat, lng) AS sets_radius,
        is_rated AND msg_offset = max(msg_offset) OVER (PARTITION BY lat, lng, is_rated)
            AS sets_colour,
        is_rated AND row_number() OVER (PARTITION BY is_rated ORDER BY msg_offset DESC) <= 50
            AS in_log
    FROM messages
)
SELECT msg_offset, sent_at, payload, sets_radius, sets_colour, in_log
FROM topic_messages JOIN roles USING (msg_offset) WHERE sets_radius OR sets_colour OR in_log
"""
