"""Streaming jobs over short posts, with columns ``seq``, ``account``, ``post_text`` and ``retweets``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import MAX_POST_LENGTH, budget_colour, remaining_length
from tallyloom.operators import posts
from tallyloom.storage.files import join_path
from tallyloom.storage.tables import KeyedTable
from tallyloom.streaming.base import StreamJob
from tallyloom.vocabulary import ANDROID_KEYWORDS, IOS_KEYWORDS


class TrendingPosts(StreamJob):
    """Filters posts by keyword, deduplicates them by text keeping the first, and ranks them by retweets on read.

    Ranks are not stored, because one new post would shift the rank of every post below it.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keywords: Sequence[str] = ANDROID_KEYWORDS + IOS_KEYWORDS,
    ):
        super().__init__(spark, folder)
        schema = "post_text string, seq bigint, account string, retweets int"
        self._posts = KeyedTable(
            spark, join_path(folder, "posts"), schema, ["post_text"]
        )
        self._keywords = keywords

    def transform(self, stream: DataFrame) -> DataFrame:
        return posts.deduplicate_posts(
            stream.filter(posts.contains_any_keyword(self._keywords))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._posts.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return posts.rank_by_shares(self._posts.read())


class LatestLengthStatus(StreamJob):
    """Tracks the characters ``remaining`` and the status ``color`` for each account's latest post.

    State holds two numbers per account rather than the post text. A late-arriving post never overwrites a newer one.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, max_length: int = MAX_POST_LENGTH
    ):
        super().__init__(spark, folder)
        schema = "account string, seq bigint, remaining int, color string"
        self._accounts = KeyedTable(
            spark, join_path(folder, "accounts"), schema, ["account"]
        )
        self._budget = max_length

    def transform(self, stream: DataFrame) -> DataFrame:
        remaining = remaining_length(F.col("post_text"), self._budget).alias(
            "remaining"
        )
        latest = stream.groupBy("account").agg(
            F.max(F.struct("seq", remaining)).alias("latest")
        )
        return latest.select(
            "account",
            "latest.*",
            budget_colour(F.col("latest.remaining")).alias("color"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._accounts.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._accounts.read()
