"""Operators for short posts with ``account``, ``post_text`` and ``retweets``. Posts are keyed by ``post_text``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import contains_any
from tallyloom.operators.keyed import first_per_key, union_sets_by_key
from tallyloom.operators.ranking import rank_by_metric
from tallyloom.vocabulary import ANDROID_KEYWORDS, IOS_KEYWORDS


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by text, keeping the first inserted (lowest ``seq``)."""
    return first_per_key(posts, "post_text", ["seq"])


def unite_feeds(feed_posts: DataFrame) -> DataFrame:
    """Deduplicate parsed feeds by post text, keeping the first occurrence from the ``account`` that sorts last."""
    deduplicated_df = union_sets_by_key(
        feed_posts, "post_text", "account", ["page_id", "element_no"]
    )
    return deduplicated_df.select("post_text", "account", "retweets")


def contains_any_keyword(keywords: Sequence[str]) -> Column:
    """Return a predicate for posts containing any keyword. It only uses the text, so apply it before deduplicating."""
    return contains_any(F.col("post_text"), keywords)


def match_keyword_lists(
    posts: DataFrame,
    first_keywords: Sequence[str] = ANDROID_KEYWORDS,
    second_keywords: Sequence[str] = IOS_KEYWORDS,
) -> DataFrame:
    """Return the posts that match either keyword list, with ``in_first`` and ``in_second`` flags."""
    matched_df = posts.filter(contains_any_keyword([*first_keywords, *second_keywords]))
    return matched_df.withColumns(
        {
            "in_first": contains_any_keyword(first_keywords),
            "in_second": contains_any_keyword(second_keywords),
        }
    )


def rank_by_shares(posts: DataFrame) -> DataFrame:
    """Add a ``rank_no`` to deduplicated posts, ordered by descending ``retweets``."""
    return rank_by_metric(posts, "retweets", "post_text")
