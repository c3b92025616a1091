"""DuckDB SQL for the non-iterative queries on the pixel table."""

_PIXEL_CHANNELS = """
SELECT image_id, x, y, argb >> 16 & 255 AS r, argb >> 8 & 255 AS g, argb & 255 AS b, argb >> 24 & 255 AS a
FROM pixels
"""

REPACKED_PIXELS = f"""
SELECT *, ((r::BIGINT * 256 + g) * 256 + b) * 256 + a AS rgba,
       ((a::BIGINT * 256 + least(r * 5 // 4, 255)) * 256 + least(g * 5 // 4, 255)) * 256 + least(b * 5 // 4, 255)
           AS brighter_argb
FROM ({_PIXEL_CHANNELS})
"""

BLURRED_PIXELS = f"""
WITH across AS (SELECT * REPLACE (x + unnest(range(-3, 4)) AS x) FROM ({_PIXEL_CHANNELS})),
     around AS (SELECT * REPLACE (y + unnest(range(-3, 4)) AS y) FROM across)
SELECT image_id, x::INTEGER AS x, y::INTEGER AS y,
       (sum(r) // count(*))::INTEGER AS r, (sum(g) // count(*))::INTEGER AS g,
       (sum(b) // count(*))::INTEGER AS b, (sum(a) // count(*))::INTEGER AS a
FROM around SEMI JOIN pixels USING (image_id, x, y) GROUP BY ALL
"""

DENSITY_SEEDS = f"""
WITH numbered AS (
    SELECT *, [255 * r // 8192, 255 * g // 8192, 255 * b // 8192] AS cell,
           row_number() OVER (PARTITION BY image_id, cell ORDER BY x, y) - 1 AS pos,
           count(*) OVER (PARTITION BY image_id, cell) AS m,
           count(*) OVER (PARTITION BY image_id) AS n
    FROM ({_PIXEL_CHANNELS})
), candidates AS (
    SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY cell, i) - 1 AS candidate_no,
           count(*) OVER (PARTITION BY image_id) AS t
    FROM (SELECT *, 96 * m // n AS c, unnest(range(c)) AS i FROM numbered)
    WHERE pos = i * (m // c)
)
SELECT image_id, seed_no::INTEGER AS seed_no, x, y, r, g, b
FROM (SELECT *, unnest(range(32)) AS seed_no FROM candidates) WHERE candidate_no = seed_no * t // 32
"""
