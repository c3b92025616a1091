"""DuckDB SQL for the queries on social media posts."""

from tallyloom.plans.inputs_sql import FEED_POSTS
from tallyloom.vocabulary import ANDROID_KEYWORDS, IOS_KEYWORDS

_HAS_ANDROID_KEYWORD = f"regexp_matches(post_text, '{'|'.join(ANDROID_KEYWORDS)}')"
_HAS_IOS_KEYWORD = f"regexp_matches(post_text, '{'|'.join(IOS_KEYWORDS)}')"
_RANK = "row_number() OVER (ORDER BY retweets DESC NULLS LAST, post_text) AS rank_no"
_RELAYED_TEXTS = "SELECT post_text FROM posts WHERE account = 'relay_desk'"

_DEDUPLICATED_FEED_POSTS = f"""
SELECT post_text, account, retweets FROM ({FEED_POSTS})
QUALIFY row_number() OVER (PARTITION BY post_text ORDER BY account DESC, page_id, element_no) = 1
"""

DEDUPLICATED_POSTS = """
SELECT * FROM posts WHERE post_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_text ORDER BY seq) = 1
"""

ACCOUNT_POSTS_UNION = """
SELECT * FROM posts WHERE post_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_text ORDER BY account DESC, seq) = 1
"""

TRENDING_FEED_POSTS = f"SELECT *, {_RANK} FROM ({_DEDUPLICATED_FEED_POSTS}) WHERE {_HAS_ANDROID_KEYWORD} OR {_HAS_IOS_KEYWORD}"

UPSERTED_POSTS = f"""
SELECT post_text, incoming.account, incoming.retweets, if(seq IS NULL, 'inserted', 'replaced') AS outcome
FROM ({_DEDUPLICATED_FEED_POSTS}) AS incoming LEFT JOIN ({DEDUPLICATED_POSTS}) USING (post_text)
UNION ALL
SELECT post_text, account, retweets, 'kept' FROM ({DEDUPLICATED_POSTS}) ANTI JOIN ({_DEDUPLICATED_FEED_POSTS}) USING (post_text)
"""

EXPORTED_POSTS = "SELECT account, post_text, retweets FROM posts"

KEYWORD_POSTS = f"SELECT *, {_HAS_ANDROID_KEYWORD} AS in_first, {_HAS_IOS_KEYWORD} AS in_second FROM posts WHERE in_first OR in_second"

POPULAR_POSTS = f"SELECT * FROM ({DEDUPLICATED_POSTS}) WHERE retweets >= 20"

RANKED_POSTS = f"SELECT *, {_RANK} FROM ({DEDUPLICATED_POSTS})"

MOST_RETWEETED_POST = (
    f"SELECT * EXCLUDE rank_no FROM ({RANKED_POSTS}) WHERE rank_no = 1"
)

TRENDING_POSTS = f"""
SELECT post_text, seq, account, retweets, {_RANK} FROM ({DEDUPLICATED_POSTS}) WHERE {_HAS_ANDROID_KEYWORD} OR {_HAS_IOS_KEYWORD}
"""

POSTS_ALSO_RELAYED = f"SELECT * FROM posts SEMI JOIN ({_RELAYED_TEXTS}) USING (post_text) WHERE account <> 'relay_desk'"

POSTS_NEVER_RELAYED = (
    f"SELECT * FROM posts ANTI JOIN ({_RELAYED_TEXTS}) USING (post_text)"
)

REMAINING_CHARACTERS = """
SELECT seq, (140 - length(post_text))::INTEGER AS remaining,
       CASE WHEN remaining >= 15 THEN 'green' WHEN remaining >= 0 THEN 'orange' WHEN remaining < 0 THEN 'red' END
           AS color
FROM posts
"""
