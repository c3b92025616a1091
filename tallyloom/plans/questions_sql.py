"""DuckDB SQL for the queries on questions and answers."""

from tallyloom.plans.articles_sql import LANGUAGE_RANKING, NUMBERED_LANGUAGES
from tallyloom.plans.inputs_sql import VALID_POSTINGS

_QUESTIONS = """
SELECT DISTINCT id AS question_id, tag, score AS question_score FROM postings WHERE posting_type = 1
"""

_ANSWERS = """
SELECT DISTINCT parent_id AS question_id, id AS answer_id, score AS answer_score
FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL
"""

THREADS = f"""
SELECT question_id, answer_id, tag, question_score, answer_score,
       count(*) OVER (PARTITION BY question_id) AS n_answers
FROM ({_QUESTIONS}) JOIN ({_ANSWERS}) USING (question_id)
"""

BEST_SCORES = f"SELECT question_id, tag, greatest(max(answer_score), 0) AS best_score FROM ({THREADS}) GROUP BY ALL"

ANSWER_QUANTIFIERS = f"""
SELECT question_id, count(answer_id) AS n_answers,
       count(*) FILTER (answer_score <= 0) = 0 AS all_positive,
       count(*) FILTER (answer_score > 0) > 0 AS any_positive
FROM ({_QUESTIONS}) LEFT JOIN ({_ANSWERS}) USING (question_id) GROUP BY question_id
"""

ANSWER_MEDIANS = f"""
SELECT question_id AS parent_id, count(*) AS n_answers, trunc(median(answer_score))::INTEGER AS median_score
FROM ({_ANSWERS}) GROUP BY question_id
"""

DOMINANT_LANGUAGE_BY_SCORE = f"""
SELECT question_score AS score, tag AS language, 100 * count(*) / sum(count(*)) OVER same_score AS percent,
       (sum(count(*)) OVER same_score)::BIGINT AS n_questions
FROM ({_QUESTIONS}) JOIN ({NUMBERED_LANGUAGES}) ON tag = term
GROUP BY question_score, tag, term_no
WINDOW same_score AS (PARTITION BY question_score)
QUALIFY row_number() OVER (PARTITION BY question_score ORDER BY count(*) DESC, term_no) = 1
"""

LOWEST_SCORES_BY_TAG = f"""
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY score)::INTEGER AS rank_no, score
FROM (SELECT * FROM postings UNION ALL BY NAME SELECT * FROM ({VALID_POSTINGS}))
WHERE posting_type = 1 AND tag <> '' QUALIFY rank_no <= 10
"""

MENTIONS_AND_QUESTIONS = f"""
SELECT language, n_articles, count(question_id) AS n_questions, trunc(median(best_score))::INTEGER AS median_score
FROM ({LANGUAGE_RANKING}) LEFT JOIN ({BEST_SCORES}) ON language = tag GROUP BY ALL
"""

_ACCEPTED = "SELECT accepted_answer AS answer_id FROM postings WHERE posting_type = 1 AND accepted_answer NOT NULL"
_UPVOTED = "SELECT id FROM postings WHERE posting_type = 2 AND score > 0"

ACCEPTED_OR_UPVOTED = f"{_ACCEPTED} UNION {_UPVOTED}"
ACCEPTED_AND_UPVOTED = f"{_ACCEPTED} INTERSECT {_UPVOTED}"
ACCEPTED_NOT_UPVOTED = f"{_ACCEPTED} EXCEPT {_UPVOTED}"

SQUARED_SCORES = "SELECT DISTINCT score::BIGINT * score AS image_value FROM postings"

QUESTION_VECTORS = f"""
SELECT question_id, (term_no * 50000)::INTEGER AS lang_x, best_score
FROM ({BEST_SCORES}) JOIN ({NUMBERED_LANGUAGES}) ON tag = term
"""

CLUSTER_SUMMARY = f"""
WITH members AS (
    SELECT term, term_no, best_score,
           [pow(lang_x - (50000 + 150000 * (i // 3)), 2) + pow(best_score - [0, 20, 200][i % 3 + 1], 2)
            FOR i IN range(15)] AS distances,
           (list_position(distances, list_min(distances)) - 1)::INTEGER AS cluster_id
    FROM ({QUESTION_VECTORS}) JOIN ({NUMBERED_LANGUAGES}) ON lang_x = term_no * 50000
)
SELECT cluster_id, first(term ORDER BY n DESC, term_no) AS language, 100 * max(n) / count(*) AS percent,
       count(*) AS n_questions, trunc(median(best_score))::INTEGER AS median_score,
       row_number() OVER (ORDER BY median_score, cluster_id)::INTEGER AS sort_no
FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id, term) AS n FROM members)
GROUP BY cluster_id
"""

CLUSTER_REPORT = f"""
SELECT sort_no,
       printf('%7d  %-17s (%-5s%%)      %7d', median_score, language,
              round(percent::DECIMAL(18, 12), 1)::VARCHAR, n_questions) AS report_line
FROM ({CLUSTER_SUMMARY})
"""
