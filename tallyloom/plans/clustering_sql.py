"""DuckDB reference SQL for the point and embedding queries that involve no iteration or randomness."""

_POINTS = "SELECT point_id, x, y, z FROM points WHERE isfinite(x) AND isfinite(y) AND isfinite(z)"

EVENLY_SPACED_POINTS = f"""
SELECT draw_no::INTEGER AS draw_no, point_id, x, y, z
FROM (SELECT *, row_number() OVER (ORDER BY point_id) - 1 AS pos FROM ({_POINTS}))
JOIN range(32) AS draws(draw_no) ON pos = draw_no * (SELECT count(*) // 32 FROM ({_POINTS}))
"""

_CLUSTER_ASSIGNMENTS = f"""
SELECT p.*, c.draw_no AS cluster_id,
       (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) + (p.z - c.z) * (p.z - c.z) AS sq_distance
FROM ({_POINTS}) p, ({EVENLY_SPACED_POINTS}) c
QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY sq_distance, cluster_id) = 1
"""

NEAREST_CENTRES = (
    f"SELECT point_id, cluster_id, sq_distance FROM ({_CLUSTER_ASSIGNMENTS})"
)

CLUSTER_TOTALS = f"""
SELECT cluster_id, count(*) AS n_points, avg(x) AS x, avg(y) AS y, avg(z) AS z FROM ({_CLUSTER_ASSIGNMENTS}) GROUP BY cluster_id
"""

UPDATED_CENTRES = f"""
SELECT draw_no AS cluster_id, coalesce(m.x, c.x) AS x, coalesce(m.y, c.y) AS y, coalesce(m.z, c.z) AS z,
       coalesce(n_points, 0) AS n_points,
       coalesce(pow(m.x - c.x, 2) + pow(m.y - c.y, 2) + pow(m.z - c.z, 2), 0) AS sq_shift
FROM ({EVENLY_SPACED_POINTS}) c LEFT JOIN ({CLUSTER_TOTALS}) m ON draw_no = m.cluster_id
"""

SIGNAL_TO_NOISE = f"""
SELECT sum(sqrt(x * x + y * y + z * z)) AS signal_sum, sum(sqrt(sq_distance)) AS noise_sum,
       if(noise_sum = 0, 'infinity'::DOUBLE, signal_sum / noise_sum) AS snr
FROM ({_CLUSTER_ASSIGNMENTS}) HAVING count(*) > 0
"""

DISTANCES_TO_LABEL_MEANS = """
WITH elements AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) AS axis, unnest(embedding)::DOUBLE AS value
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64
)
SELECT vec_id, label, sum(gap * gap) AS sq_distance, sqrt(sq_distance) AS distance
FROM (SELECT *, value - avg(value) OVER (PARTITION BY label, axis) AS gap FROM elements)
GROUP BY vec_id, label
"""
