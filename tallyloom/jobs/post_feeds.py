"""Jobs that rank trending posts from fetched feeds and upsert the feeds into a post store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import posts
from tallyloom.sources.feeds import read_feeds
from tallyloom.sources.tables import read_table
from tallyloom.storage.files import join_path
from tallyloom.storage.tables import KeyedTable, write_table
from tallyloom.vocabulary import ANDROID_KEYWORDS, IOS_KEYWORDS


def rank_trending_posts(
    spark: SparkSession,
    source: str,
    output: str,
    first_keywords: Sequence[str] = ANDROID_KEYWORDS,
    second_keywords: Sequence[str] = IOS_KEYWORDS,
) -> DataFrame:
    """Combine the feeds of all accounts and rank the posts matching either keyword list by share count.

    Writes ``quarantine`` and ``trending``.
    """
    is_relevant = posts.contains_any_keyword([*first_keywords, *second_keywords])
    matching_df = read_feeds(spark, source, where=is_relevant).quarantine_in(output)
    return write_table(
        posts.rank_by_shares(posts.unite_feeds(matching_df)), output, "trending"
    )


def open_post_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the post store that ``merge_feeds`` maintains in ``folder``."""
    return KeyedTable(
        spark,
        join_path(folder, "store"),
        "post_text string, account string, retweets int",
        ["post_text"],
    )


def merge_feeds(
    spark: SparkSession, source: str, output: str, initial_posts: str | None = None
) -> DataFrame:
    """Upsert fetched feeds into a post store keyed by text, overwriting existing posts on conflict.

    A new store is initialised from the ``initial_posts`` table, if given. The upsert is atomic, and merging the
    same feeds again leaves the posts unchanged. Returns the store's contents with each post's ``outcome``:
    inserted, replaced or kept.
    """
    store = open_post_store(spark, output)
    if initial_posts and store.is_new():
        store.upsert(posts.deduplicate_posts(read_table(spark, initial_posts, "posts")))
    version = store.upsert(
        posts.unite_feeds(read_feeds(spark, source).quarantine_in(output))
    )

    existing_df = store.read(before=version).select(
        "post_text", F.struct("account", "retweets").alias("old")
    )
    incoming_df = store.upserted(version).select(
        "post_text", F.struct("account", "retweets").alias("new")
    )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .otherwise("replaced")
    )
    merged_df = existing_df.join(incoming_df, "post_text", "full").withColumn(
        "post", F.coalesce("new", "old")
    )
    return merged_df.select("post_text", "post.*", outcome.alias("outcome"))
