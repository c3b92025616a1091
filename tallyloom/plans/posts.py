"""Queries that deduplicate, filter and rank social media posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import budget_colour, remaining_length
from tallyloom.jobs.post_feeds import merge_feeds, rank_trending_posts
from tallyloom.operators import keyed, posts, ranking, stats
from tallyloom.sinks import json_lines
from tallyloom.sources.tables import load, table_path
from tallyloom.storage.scratch import new_scratch_path
from tallyloom.vocabulary import ANDROID_KEYWORDS, IOS_KEYWORDS

# The account that reposts content from other accounts.
RELAY_ACCOUNT = "relay_desk"


def trending_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feed posts with Android or iOS keywords by retweets, deduplicated across accounts."""
    return rank_trending_posts(
        spark, table_path(data_dir, "feed_pages"), new_scratch_path(spark, "trending")
    )


def post_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed posts into the existing post store and return its contents."""
    feeds_path = table_path(data_dir, "feed_pages")
    posts_path = table_path(data_dir, "posts")
    return merge_feeds(
        spark,
        feeds_path,
        new_scratch_path(spark, "post-store"),
        initial_posts=posts_path,
    )


def write_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all posts as JSON Lines and read them back."""
    path = json_lines.write_posts(
        load(spark, data_dir, "posts"), new_scratch_path(spark, "post-export")
    )
    return json_lines.read_posts(spark, path)


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with Android or iOS keywords, flagging which keyword lists matched."""
    return posts.match_keyword_lists(load(spark, data_dir, "posts"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts by text, keeping the first one inserted."""
    return posts.deduplicate_posts(load(spark, data_dir, "posts"))


def union_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all accounts' posts by text, keeping duplicates from the account that sorts last."""
    return keyed.union_sets_by_key(
        load(spark, data_dir, "posts"), "post_text", "account", ["seq"]
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated posts with at least 20 retweets."""
    return dedup_by_key(spark, data_dir).filter(F.col("retweets") >= 20)


def top_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most retweeted post after deduplication."""
    return ranking.top_row(dedup_by_key(spark, data_dir), "retweets", "post_text")


def sort_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all deduplicated posts by retweets."""
    return posts.rank_by_shares(dedup_by_key(spark, data_dir))


def trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deduplicated posts with Android or iOS keywords by retweets."""
    matching_posts = load(spark, data_dir, "posts").filter(
        posts.contains_any_keyword(ANDROID_KEYWORDS + IOS_KEYWORDS)
    )
    return posts.rank_by_shares(
        posts.deduplicate_posts(matching_posts).select(
            "post_text", "seq", "account", "retweets"
        )
    )


def semi_join_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts from other accounts whose text was also posted by the relay account."""
    all_posts = load(spark, data_dir, "posts")
    is_relayed = F.col("account") == RELAY_ACCOUNT
    return keyed.semi_join(
        all_posts.filter(~is_relayed), all_posts.filter(is_relayed), "post_text"
    )


def anti_join_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose text was never posted by the relay account."""
    all_posts = load(spark, data_dir, "posts")
    return keyed.anti_join(
        all_posts, all_posts.filter(F.col("account") == RELAY_ACCOUNT), "post_text"
    )


def length_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's remaining characters out of 140, with a green, orange or red status."""
    remaining = remaining_length(F.col("post_text"))
    return load(spark, data_dir, "posts").select(
        "seq", remaining.alias("remaining"), budget_colour(remaining).alias("color")
    )


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of distinct post texts per account."""
    estimates = stats.approx_distinct(
        load(spark, data_dir, "posts"), ["account"], "post_text"
    )
    return estimates.withColumnRenamed("approx_distinct", "approx_texts")
