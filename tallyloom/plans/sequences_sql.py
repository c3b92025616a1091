"""DuckDB SQL for the queries on ordered data."""

from tallyloom.plans.inputs_sql import ARTICLES
from tallyloom.plans.streams_sql import ROOT_SETS

_HEIGHTS = "SELECT DISTINCT * FROM signal_updates WHERE input_name = 'height' AND isfinite(reading)"

LINE_OF_SIGHT = f"""
SELECT seq, series_id, pos, max(if(pos = 0, 0, reading / pos)) OVER (PARTITION BY series_id ORDER BY pos) AS max_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts, seq) - 1 AS pos FROM ({_HEIGHTS}))
"""

GLOBAL_LINE_OF_SIGHT = f"""
SELECT seq, pos, max(if(pos = 0, 0, reading / pos)) OVER (ORDER BY pos) AS max_ratio
FROM (SELECT *, row_number() OVER (ORDER BY ts, seq) - 1 AS pos FROM ({_HEIGHTS}))
"""

_BALANCE_COLUMNS = """
coalesce(sum(step), 0)::BIGINT AS final_depth, least(min(depth), 0)::BIGINT AS min_depth,
final_depth = 0 AND min_depth = 0 AS balanced
"""

EVENT_BALANCE = f"""
SELECT series_id, {_BALANCE_COLUMNS}
FROM (
    SELECT series_id, CASE input_name WHEN 'open' THEN 1 WHEN 'close' THEN -1 ELSE 0 END AS step,
           sum(step) OVER (PARTITION BY series_id ORDER BY ts, seq) AS depth
    FROM (SELECT DISTINCT * FROM signal_updates)
) GROUP BY series_id
"""

QUADRATIC_ROOTS = f"SELECT series_id, roots FROM ({ROOT_SETS})"


def _bracket_steps_sql(table_name: str, text_col: str) -> str:
    return f"""
    SELECT line_no, unnest([if(b = '(', 1, -1) FOR b IN brackets]) AS step, generate_subscripts(brackets, 1) AS place
    FROM (SELECT line_no, regexp_extract_all({text_col}, '[()]') AS brackets FROM {table_name})
    """


ARTICLE_BRACKET_BALANCE = f"""
WITH articles AS ({ARTICLES}), depths AS (
    SELECT *, sum(step) OVER (PARTITION BY line_no ORDER BY place) AS depth
    FROM ({_bracket_steps_sql("articles", "article_text")})
)
SELECT line_no, {_BALANCE_COLUMNS} FROM articles LEFT JOIN depths USING (line_no) GROUP BY line_no
"""

DUMP_BRACKET_BALANCE = f"""
SELECT count(*) FILTER (step = 1) AS n_open, count(*) FILTER (step = -1) AS n_close, {_BALANCE_COLUMNS}
FROM (
    SELECT step, sum(step) OVER (ORDER BY line_no, place) AS depth
    FROM ({_bracket_steps_sql("article_lines", "raw_line")})
)
"""
