"""DuckDB SQL for the final results of streaming queries that have no batch equivalent."""

LATEST_DISCRIMINANTS = """
WITH latest AS (
    SELECT series_id, input_name, if(isfinite(reading), reading, NULL) AS reading
    FROM signal_updates WHERE input_name IN ('a', 'b', 'c')
    QUALIFY row_number() OVER (PARTITION BY series_id, input_name ORDER BY ts DESC, seq DESC) = 1
)
SELECT series_id,
       max(reading) FILTER (input_name = 'a') AS a,
       max(reading) FILTER (input_name = 'b') AS b,
       max(reading) FILTER (input_name = 'c') AS c,
       b * b - 4 * a * c AS delta
FROM latest GROUP BY series_id
"""

ROOT_SETS = f"""
SELECT series_id,
       CASE WHEN a = 0 OR NOT isfinite(delta) THEN NULL WHEN delta < 0 THEN [] WHEN delta = 0 THEN [-b / (2 * a)]
            WHEN delta > 0 THEN list_sort([larger / (2 * a), 2 * c / larger]) END AS roots,
       len(roots)::INTEGER AS n_roots
FROM (SELECT *, if(b < 0, 1, -1) * (abs(b) + sqrt(abs(delta))) AS larger FROM ({LATEST_DISCRIMINANTS}))
"""

LATEST_LENGTH_STATUS = """
SELECT account, seq, (140 - length(post_text))::INTEGER AS remaining,
       CASE WHEN remaining < 0 THEN 'red' WHEN remaining < 15 THEN 'orange'
            WHEN remaining >= 15 THEN 'green' END AS color
FROM posts QUALIFY seq = max(seq) OVER (PARTITION BY account)
"""

VALUE_CHANGES = """
WITH timely AS (
    SELECT seq, series_id, input_name, ts, if(isnan(reading), NULL, reading) AS reading
    FROM (SELECT DISTINCT * FROM signal_updates)
    QUALIFY ts = max(ts) OVER (PARTITION BY series_id, input_name ORDER BY seq)
)
SELECT * FROM timely
WINDOW arrivals AS (PARTITION BY series_id, input_name ORDER BY seq)
QUALIFY row_number() OVER arrivals = 1 OR reading IS DISTINCT FROM lag(reading) OVER arrivals
"""
