"""DuckDB reference SQL for character frequencies."""

from tallyloom.plans.inputs_sql import ARTICLES

SYMBOL_FREQUENCIES = f"""
SELECT symbol, count(*) AS n, row_number() OVER (ORDER BY n, symbol)::INTEGER AS rank_no
FROM (SELECT unnest(string_split(article_text, '')) AS symbol FROM ({ARTICLES}))
WHERE symbol <> '' GROUP BY symbol
"""
