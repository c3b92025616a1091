"""DuckDB SQL for the spatial queries."""

_POINTS_WITH_BOUNDS = """
SELECT * REPLACE (if(isfinite(weight) AND weight > 0, weight, 0) AS weight),
       min(x) OVER () AS least_x, min(y) OVER () AS least_y,
       greatest(max(x) OVER () - least_x, max(y) OVER () - least_y) AS box_size
FROM points WHERE isfinite(x) AND isfinite(y)
"""

BOUNDING_BOX = f"""
SELECT min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y,
       max_x - min_x AS width, max_y - min_y AS height,
       min_x + width / 2 AS center_x, min_y + height / 2 AS center_y, greatest(width, height) AS size
FROM ({_POINTS_WITH_BOUNDS}) HAVING count(*) > 0
"""

_CELLS = f"""
SELECT *, box_size / pow(2, zoom) AS side,
       if(side = 0, 0, least(floor((x - least_x) / side), pow(2, zoom) - 1))::INTEGER AS cell_x,
       if(side = 0, 0, least(floor((y - least_y) / side), pow(2, zoom) - 1))::INTEGER AS cell_y
FROM (SELECT *, unnest(range(9))::INTEGER AS zoom FROM ({_POINTS_WITH_BOUNDS}))
"""

SECTORS = f"SELECT point_id, cell_x, cell_y FROM ({_CELLS}) WHERE zoom = 3"

QUADTREE = f"""
SELECT zoom, cell_x, cell_y, count(*) AS n_points, sum(weight) AS total_weight,
       if(total_weight = 0, min(least_x + (cell_x + 0.5) * side), sum(weight * x) / total_weight) AS mass_x,
       if(total_weight = 0, min(least_y + (cell_y + 0.5) * side), sum(weight * y) / total_weight) AS mass_y
FROM ({_CELLS}) GROUP BY zoom, cell_x, cell_y
"""

_FAR_BORDER_POINTS = f"""
SELECT *, sqrt(dx * dx + dy * dy) AS distance,
       if(isfinite(xspeed) AND isfinite(yspeed), dx * xspeed + dy * yspeed, NULL) AS outward
FROM (
    SELECT *, sum(weight) OVER () AS total_weight,
           x - if(total_weight = 0, least_x + box_size / 2, sum(weight * x) OVER () / total_weight) AS dx,
           y - if(total_weight = 0, least_y + box_size / 2, sum(weight * y) OVER () / total_weight) AS dy
    FROM ({_CELLS}) WHERE zoom = 3
)
WHERE box_size > 0 AND (cell_x IN (0, 7) OR cell_y IN (0, 7)) AND distance > box_size / 2
"""

OUTLIERS = f"SELECT point_id, distance, coalesce(outward > 0, false) AS moving_away FROM ({_FAR_BORDER_POINTS})"

ESCAPE_TESTS = f"""
SELECT point_id, outward / distance AS outward_speed, sqrt(200 * total_weight / distance) AS escape_speed,
       coalesce(outward_speed > 2 * escape_speed, false) AS escaping
FROM ({_FAR_BORDER_POINTS})
"""

REMAINING_FAST_POINTS = f"""
WITH points AS (FROM fast_points)
FROM points WHERE isfinite(x) AND isfinite(y) AND point_id NOT IN (SELECT point_id FROM ({ESCAPE_TESTS}) WHERE escaping)
"""
