"""DuckDB SQL that parses the raw input tables. The other SQL modules build on these queries."""

ARTICLES = """
SELECT line_no, raw_line[15 : marker - 1] AS title, raw_line[marker + 14 : length(raw_line) - 16] AS article_text
FROM (SELECT *, strpos(raw_line, '</title><text>') AS marker FROM article_lines)
WHERE marker > 14 AND length(raw_line) - (marker + 13) >= 16
"""

VALID_POSTINGS = """
SELECT line_no,
       try_cast(f[1] AS INTEGER) AS posting_type,
       try_cast(f[2] AS BIGINT) AS id,
       try_cast(f[3] AS BIGINT) AS accepted_answer,
       try_cast(f[4] AS BIGINT) AS parent_id,
       try_cast(f[5] AS INTEGER) AS score,
       nullif(f[6], '') AS tag
FROM (SELECT line_no, string_split(raw_line, ',') AS f FROM posting_lines)
WHERE list_bool_and([regexp_full_match(field, '([+-]?[0-9]+)?') FOR field IN f[1:5]])
  AND posting_type IS NOT NULL AND id IS NOT NULL AND score IS NOT NULL
  AND (f[3] = '' OR accepted_answer IS NOT NULL) AND (f[4] = '' OR parent_id IS NOT NULL)
"""

DIARY_HEADER = """
SELECT line_no, string_split(raw_line, ',') AS names
FROM survey_lines
WHERE list_has_all(string_split(raw_line, ','), ['telfs', 'tesex', 'teage'])
ORDER BY line_no LIMIT 1
"""

VALID_DIARIES = rf"""
SELECT line_no, f[1] AS case_id, try_cast(f[2:] AS DOUBLE[]) AS field_values
FROM (SELECT line_no, string_split(raw_line, ',') AS f FROM survey_lines)
WHERE len(f) = (SELECT len(names) FROM ({DIARY_HEADER}))
  AND list_bool_and([regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?') FOR field IN f[2:]])
"""

_ARRAY_PAGES = """
SELECT page_id, account, CASE WHEN json_valid(payload) THEN payload::JSON END AS page
FROM feed_pages WHERE json_type(page) = 'ARRAY'
"""

FEED_POSTS = rf"""
WITH elements AS (
    SELECT page_id, account, unnest(page -> '$[*]') AS element,
           (generate_subscripts(page -> '$[*]', 1) - 1)::INTEGER AS element_no
    FROM ({_ARRAY_PAGES})
), members AS (
    SELECT *, element -> if((element ->> '$.retweets') IS NULL, '$.retweet_count', '$.retweets') AS shares
    FROM elements WHERE json_type(element, '$.text') = 'VARCHAR'
)
SELECT page_id, element_no, account, element ->> '$.text' AS post_text,
       try_cast(trunc(try_cast(shares ->> '$' AS DOUBLE)) AS INTEGER) AS retweets
FROM members
WHERE retweets IS NOT NULL
  AND (json_type(shares) <> 'VARCHAR' OR regexp_full_match(shares ->> '$', '[+-]?[0-9]+(\.[0-9]+)?'))
"""

WORD_LIST = "SELECT line_no, word FROM word_list"

# SQL cannot decode images, so this covers only the four text inputs.
REJECTED_TEXT_RECORDS = f"""
SELECT 'article_lines' AS source, line_no AS record_id
FROM article_lines ANTI JOIN ({ARTICLES}) USING (line_no)
UNION ALL
SELECT 'posting_lines', line_no FROM posting_lines ANTI JOIN ({VALID_POSTINGS}) USING (line_no)
UNION ALL
SELECT 'survey_lines', line_no
FROM survey_lines ANTI JOIN ({VALID_DIARIES}) USING (line_no) ANTI JOIN ({DIARY_HEADER}) USING (line_no)
UNION ALL
SELECT 'feed_pages', page_id
FROM feed_pages
LEFT JOIN ({_ARRAY_PAGES}) USING (page_id)
LEFT JOIN (SELECT page_id, count(*) AS n_valid FROM ({FEED_POSTS}) GROUP BY ALL) USING (page_id)
WHERE json_array_length(page) IS DISTINCT FROM coalesce(n_valid, 0)
"""
