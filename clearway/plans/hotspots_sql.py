"""DuckDB SQL equivalents of the hotspot jobs."""

from clearway.plans.shared_sql import TRIMMED_CTE, to_decimal


def _grid_cells_cte(cells_per_degree: int) -> str:
    return f"""placed AS (
    SELECT round({to_decimal("start_lat")} * {cells_per_degree})::INT AS y,
        round({to_decimal("start_lng")} * {cells_per_degree})::INT AS x, street, severity
    FROM accident_history WHERE start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180
        AND y IS NOT NULL AND x IS NOT NULL
)"""


RANKED_CELLS = f"""
WITH {_grid_cells_cte(10)}
SELECT y AS lat_tenths, x AS lng_tenths, count(*) AS n_accidents,
    count(*) FILTER (severity IN (3, 4)) AS n_severe, avg(severity) AS mean_severity,
    first(street ORDER BY n_on_street DESC, street) FILTER (street IS NOT NULL) AS top_street,
    rank() OVER (ORDER BY count(*) DESC) AS cell_rank
FROM (SELECT *, count(*) OVER (PARTITION BY y, x, street) AS n_on_street FROM placed)
GROUP BY y, x
"""

# Flood-fill each region, starting from every cell with no neighbour earlier in (y, x) order.
DENSE_REGIONS = f"""
WITH RECURSIVE {_grid_cells_cte(100)},
dense AS (SELECT y, x, count(*) AS n_accidents FROM placed GROUP BY ALL HAVING count(*) >= 3),
touching AS (
    SELECT a.y, a.x, b.y AS next_y, b.x AS next_x
    FROM dense a JOIN dense b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND abs(a.x - b.x) <= 1
),
flood AS (
    SELECT y, x, [y, x] AS origin FROM touching
    GROUP BY y, x HAVING min([next_y, next_x]) = [y, x]
    UNION
    SELECT next_y, next_x, origin FROM flood JOIN touching USING (y, x)
)
SELECT y AS cell_lat, x AS cell_lng, n_accidents, region[1] AS region_lat, region[2] AS region_lng,
    count(*) OVER (PARTITION BY region) AS region_cells,
    sum(n_accidents) OVER (PARTITION BY region)::BIGINT AS region_accidents
FROM dense JOIN (SELECT y, x, min(origin) AS region FROM flood GROUP BY y, x) USING (y, x)
"""

ACCIDENT_CHAINS = f"""
WITH RECURSIVE {TRIMMED_CTE},
used AS (
    SELECT accident_id AS id, radians(start_lat) AS lat, radians(start_lng) AS lng,
        floor(epoch(start_time))::BIGINT AS began, floor(epoch(end_time))::BIGINT AS ended
    FROM trimmed WHERE start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180
        AND NOT isnan(start_lat + start_lng)
),
primaries AS (
    SELECT a.id, b.id AS primary_id, a.began - b.began AS gap_seconds,
        2 * 3958.8 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
            + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2))) AS gap_miles
    FROM used a JOIN used b ON b.began < a.began AND b.ended > a.began
    WHERE gap_miles <= 2
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.began DESC, b.id) = 1
),
steps AS (
    SELECT id, id AS reached, 0::BIGINT AS n FROM used
    UNION ALL
    SELECT steps.id, primary_id, n + 1 FROM steps JOIN primaries ON primaries.id = reached
)
SELECT id AS accident_id, primary_id, gap_seconds, gap_miles,
    arg_max(reached, n) AS root_id, max(n) AS chain_depth
FROM steps LEFT JOIN primaries USING (id) GROUP BY ALL
"""
