"""DuckDB reference SQL for the anagram queries.

DuckDB's ``lower`` does not apply the special casing rules for dotted I and final sigma.
"""

from tallyloom.plans.articles_sql import TOKEN_RANKING
from tallyloom.plans.inputs_sql import ARTICLES


def _signature_sql(word_expr: str) -> str:
    return f"array_to_string(list_sort(string_split(lower({word_expr}), '')), '')"


ANAGRAM_INDEX = f"""
SELECT {_signature_sql("word")} AS signature, list(word ORDER BY line_no) AS words, count(*) AS n_words
FROM word_list GROUP BY signature
"""

TITLE_SIGNATURES = f"""
SELECT line_no, title, {_signature_sql("replace(title, ' ', '')")} AS signature FROM ({ARTICLES})
"""

TOKEN_ANAGRAM_GROUPS = f"""
SELECT {_signature_sql("token")} AS signature, list(token ORDER BY token) AS words, count(*) AS n_words
FROM ({TOKEN_RANKING}) GROUP BY signature
"""

DICTIONARY_ANAGRAMS = f"""
SELECT token AS probe, line_no AS word_line_no, word
FROM ({TOKEN_RANKING}) JOIN word_list ON {_signature_sql("token")} = {_signature_sql("word")}
"""

POST_TOKEN_LOOKUPS = f"""
SELECT probe, coalesce(words, []) AS words, coalesce(n_words, 0) AS n_words
FROM (SELECT DISTINCT unnest(string_split(post_text, ' ')) AS probe FROM posts)
LEFT JOIN ({ANAGRAM_INDEX}) ON signature = {_signature_sql("probe")}
WHERE probe <> ''
"""
