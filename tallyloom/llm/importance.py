"""Drawing the documents that are most like a target corpus, by importance resampling (after Xie et al., 2023).

A text is a bag of hashed runs of words. One array holds how much likelier each bucket is in the target than in the
corpus, a document's weight is a sum of lookups in it, and Gumbel noise turns the highest weights into a sample without
replacement. Texts are read once and never shuffled. The corpus is not sorted either: counts bisect the scores down to
the cutoff, and only the drawn rows are partitioned by range for their ranks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.frames import with_columns_no_pushdown
from tallyloom.llm.relational import (
    ascii_lower,
    skew_safe_join,
    indices,
    quoted_col,
    materialize,
    split_words,
)
from tallyloom.operators.ordering import number_rows

# A word of a feature has ASCII letters and digits, and everything beyond ASCII. Java looks single characters up in a
# table, but tries ranges one after the other.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Logarithms are kept as whole numbers of these parts of one, so that sums do not depend on their order.
_FIXED_POINT_SCALE = 1_000


@dataclass(frozen=True)
class ResamplingSettings:
    """Features are the runs of up to ``longest_run`` words, hashed into ``buckets``.

    Of the documents with at least ``min_words``, ``percent`` are drawn, rounded down. The ``seed`` fixes the noise.
    """

    percent: int = 10
    min_words: int = 20
    longest_run: int = 1
    buckets: int = 10_000
    seed: int = 2024

    def __post_init__(self):
        if not 0 <= self.percent <= 100 or min(self.longest_run, self.buckets) < 1:
            raise ValueError(
                "percent must lie between 0 and 100, and longest_run and buckets must be positive"
            )


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For every row its ``doc_id``, ``n_features``, ``weight``, noisy ``score`` and ``rank``, null if undrawn.

    ``target`` needs only the text column. Only A to Z are lower-cased. A null or empty text has no features and weighs
    0, and a long one counts whole. Ranks run from 1, and ties go to the smaller id. Repeated rows each count and each
    get a result; as many are drawn as there is room for. A row without an id has no score and is not among those to
    draw from. Other columns are ignored. An empty table gives no rows, and an empty target favours rare buckets.
    """
    doc_id = quoted_col(id_column).cast("bigint").alias("doc_id")
    row_no = F.monotonically_increasing_id().alias("row_no")
    bags = materialize(
        _hash_ngram_features(
            docs.select(doc_id, quoted_col(text_column).alias("text")), settings
        ),
        "features",
    )
    target_bags = _hash_ngram_features(
        target.select(quoted_col(text_column).alias("text")), settings
    )
    gains = _log_ratios(
        _bucket_counts(bags, settings.buckets),
        _bucket_counts(target_bags, settings.buckets),
    )

    weight = F.aggregate(
        "features", F.lit(0).cast("bigint"), lambda total, bucket: total + gains[bucket]
    )
    weighed = with_columns_no_pushdown(
        bags, n_features=F.size("features").cast("bigint"), weight=weight
    )
    is_eligible = (
        (F.col("n_words") >= settings.min_words) & F.col("doc_id").isNotNull()
    ).alias("is_eligible")
    score = (F.col("weight") + _gumbel_noise(settings.seed)).alias("score")
    scored = materialize(
        weighed.select("doc_id", "n_features", "weight", score, is_eligible, row_no),
        "scores",
    )

    eligible = (
        scored.filter("is_eligible")
        .select("score", "doc_id")
        .hint("rebalance")
        .persist()
    )
    try:
        n_drawn = eligible.count() * settings.percent // 100
        is_drawn = F.col("is_eligible") & is_in_top_n(eligible, n_drawn)
    finally:
        eligible.unpersist()
    ranked = number_rows(
        scored.filter(is_drawn), [F.desc("score"), "doc_id", "row_no"], "rank"
    )
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~is_drawn), allowMissingColumns=True).drop(
        "is_eligible", "row_no"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs``, unchanged, whose id ``rank_by_importance`` draws. Rows that share an id stay together."""
    drawn = (
        rank_by_importance(docs, target, settings, id_column, text_column)
        .dropna(subset="rank")
        .select("doc_id")
    )
    rows = docs.select(
        F.struct("*").alias("row"), quoted_col(id_column).cast("bigint").alias("doc_id")
    )
    return skew_safe_join(rows, drawn, ["doc_id"], "left_semi").select("row.*")


def is_in_top_n(scored: DataFrame, n: int) -> Column:
    """Whether a row is, or equals, one of the ``n`` with the highest ``score`` and then the smallest ``doc_id``."""
    if not n:
        return F.lit(False)
    descending = F.bitwise_not("score")
    doc_id = F.col("doc_id")
    cutoff, n_tied = _nth_smallest(scored, descending, n)
    last_id, _ = _nth_smallest(scored.filter(descending == cutoff), doc_id, n_tied)
    return (descending < cutoff) | ((descending == cutoff) & (doc_id <= last_id))


def _nth_smallest(rows: DataFrame, value: Column, n: int) -> tuple[int, int]:
    """The ``n``-th smallest integer ``value``, and how many of the first ``n`` rows have it.

    Each job counts the rows up to the middle of the range and moves one bound to the nearest value on the proper side.
    """
    (low, high), n_below = rows.agg(F.min(value), F.max(value)).first(), 0
    while low < high:
        is_low = value <= (low + high) // 2
        nearest = F.max(F.when(is_low, value)), F.min(F.when(~is_low, value))
        n_low, last_low, first_high = rows.agg(F.count_if(is_low), *nearest).first()
        if n_low < n:
            low, n_below = first_high, n_low
        else:
            high = last_low
    return low, n - n_below


def _hash_ngram_features(docs: DataFrame, settings: ResamplingSettings) -> DataFrame:
    """Replace ``text`` by ``n_words`` and the buckets of its ``features``."""
    words = F.col("words")

    def runs(length: int) -> Column:
        starts = indices(F.size(words) - length + 1)
        return F.transform(
            starts,
            lambda at: F.concat_ws(" ", *(words[at + step] for step in range(length))),
        )

    features = F.concat(words, *map(runs, range(2, settings.longest_run + 1)))
    buckets = F.transform(
        features, lambda feature: (F.crc32(feature) % settings.buckets).cast("int")
    )
    split = with_columns_no_pushdown(
        docs, words=F.transform(split_words("text", _WORD_PATTERN), ascii_lower)
    )
    return split.withColumns({"n_words": F.size(words), "features": buckets}).drop(
        "text", "words"
    )


def _bucket_counts(bags: DataFrame, buckets: int) -> list[int]:
    counts = dict(
        bags.select(F.explode("features").alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _log_ratios(in_corpus: list[int], in_target: list[int]) -> Column:
    """Each bucket's log ratio of its shares in the target and in the corpus, smoothed by adding one to all counts."""
    corpus_size, target_size = (
        float(sum(counts) + len(counts)) for counts in (in_corpus, in_target)
    )
    ratios = (
        (t + 1) * corpus_size / ((s + 1) * target_size)
        for s, t in zip(in_corpus, in_target)
    )
    # One string folds into a single constant, where a list would add an expression per bucket to the plan.
    listed = ",".join(
        str(math.floor(_FIXED_POINT_SCALE * math.log(ratio))) for ratio in ratios
    )
    return F.split(F.lit(listed), ",").cast("array<bigint>")


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    fraction = (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5
    ) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(fraction)))
