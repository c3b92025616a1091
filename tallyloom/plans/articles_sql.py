"""DuckDB reference SQL for the article and term queries."""

from collections.abc import Sequence

from tallyloom.plans.articles import DOCUMENT_TERMS
from tallyloom.plans.inputs_sql import ARTICLES
from tallyloom.vocabulary import LANGUAGES


def _numbered_terms_sql(terms: Sequence[str]) -> str:
    return (
        f"SELECT unnest({list(terms)}) AS term, unnest(range({len(terms)})) AS term_no"
    )


NUMBERED_LANGUAGES = _numbered_terms_sql(LANGUAGES)

_TOKENISED = f"SELECT line_no, title, list_distinct(string_split(article_text, ' ')) AS tokens FROM ({ARTICLES})"

_TOKENS = f"SELECT * FROM (SELECT unnest(tokens) AS term, line_no, title FROM ({_TOKENISED})) WHERE term <> ''"

LANGUAGE_INDEX = f"SELECT * FROM ({_TOKENS}) WHERE term IN {LANGUAGES}"

LANGUAGE_RANKING = f"""
SELECT term AS language, count(line_no) AS n_articles,
       row_number() OVER (ORDER BY n_articles DESC, term_no)::INTEGER AS rank_no
FROM ({NUMBERED_LANGUAGES}) LEFT JOIN ({LANGUAGE_INDEX}) USING (term)
GROUP BY term, term_no
"""

MENTIONED_LANGUAGE_RANKING = f"""
SELECT language AS term, n_articles AS n_docs, rank_no FROM ({LANGUAGE_RANKING}) WHERE n_articles > 0
"""

JAVA_ARTICLES = (
    f"SELECT line_no, title FROM ({_TOKENISED}) WHERE list_contains(tokens, 'Java')"
)

JAVA_ARTICLE_COUNT = f"SELECT 'Java' AS term, count(*) AS n_docs FROM ({JAVA_ARTICLES})"

DOCUMENT_TERM_RANKING = f"""
SELECT term, count(doc_id) AS n_docs, row_number() OVER (ORDER BY n_docs DESC, term_no)::INTEGER AS rank_no
FROM ({_numbered_terms_sql(DOCUMENT_TERMS)})
LEFT JOIN (SELECT doc_id, unnest(list_distinct(string_split(text, ' '))) AS term FROM documents) USING (term)
GROUP BY term, term_no
"""

MENTIONED_DOCUMENT_TERM_RANKING = (
    f"SELECT * FROM ({DOCUMENT_TERM_RANKING}) WHERE n_docs > 0"
)

BOOLEAN_SEARCH = f"""
SELECT line_no, title FROM ({_TOKENISED})
WHERE list_has_any(tokens, ['Java', 'Python']) AND list_has_any(tokens, ['JavaScript', 'C#'])
  AND NOT list_contains(tokens, 'PHP')
"""

SEARCH_RANKINGS = f"""
WITH articles AS ({_TOKENISED}), hits AS (
    SELECT 1 AS search_no, line_no FROM articles WHERE list_has_any(tokens, {list(LANGUAGES)})
    UNION ALL SELECT 2, line_no FROM ({BOOLEAN_SEARCH})
    UNION ALL SELECT 3, line_no FROM articles WHERE list_has_any(tokens, ['Scala', 'Haskell', 'Clojure'])
    UNION ALL SELECT 4, line_no FROM articles WHERE list_contains(tokens, 'C++') AND NOT list_contains(tokens, 'Java')
)
SELECT search_no, term, n_hits, count(*) AS n_articles,
       row_number() OVER (PARTITION BY search_no ORDER BY n_articles DESC, term_no)::INTEGER AS rank_no
FROM (SELECT *, count(*) OVER (PARTITION BY search_no) AS n_hits FROM hits)
JOIN ({LANGUAGE_INDEX}) USING (line_no) JOIN ({NUMBERED_LANGUAGES}) USING (term)
GROUP BY search_no, term, n_hits, term_no
"""

LATEST_PAGES_INDEX = f"""
SELECT term, title, line_no FROM ({LANGUAGE_INDEX})
WHERE line_no IN (SELECT max(line_no) FROM ({ARTICLES}) GROUP BY title)
"""

LANGUAGE_COOCCURRENCE = f"""
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS n
    FROM ({LANGUAGE_INDEX}) JOIN ({NUMBERED_LANGUAGES}) USING (term)
)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_both,
       a.n + b.n - n_both AS n_either, n_both / n_either AS overlap
FROM mentions a JOIN mentions b ON a.line_no = b.line_no AND a.term_no < b.term_no
GROUP BY a.term, b.term, a.n, b.n
"""

TOKEN_RANKING = f"""
SELECT term AS token, count(*) AS n_articles, row_number() OVER (ORDER BY n_articles DESC, term) AS rank_no
FROM ({_TOKENS}) GROUP BY term
"""
