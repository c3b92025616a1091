"""Mix data sources to target weights using only Spark SQL.

Each source's documents are arranged in a seeded order, repeated for every epoch, and the resulting word stream is
split into blocks. The source's target sets its block quota, ``splitting_tree`` assigns the blocks to shards, and
documents are shuffled within each shard. Planning uses only document sizes, and every source is distributed across
all tasks regardless of its size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numeric import int_div
from tallyloom.llm.relational import WORD_PATTERN, content_hash, indices
from tallyloom.llm.splitting_tree import assign_blocks_to_shards
from tallyloom.settings import SHUFFLE_PARTITIONS
from tallyloom.storage.scratch import checkpoint, checkpoint_and_aggregate


@dataclass(frozen=True)
class MixSettings:
    """Source mixing parameters. All sizes are in words.

    A budget of ``volume`` times the corpus size is allocated to the sources by weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed. With ``whole_documents``, a source deviates
    from its target by at most half a document. Otherwise, its last sample is truncated to meet the target.
    """

    volume: float = 1.5
    max_epochs: float = 2.0
    whole_documents: bool = True
    block_words: int = 4_096
    shard_words: int = 1 << 21
    min_shards: int = 16
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.volume, self.max_epochs) < 0
            or min(self.block_words, self.shard_words, self.min_shards) < 1
        ):
            raise ValueError(
                "volume and max_epochs must not be negative, and the sizes must be positive"
            )


def cyclic_source_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight",
        F.lit([float(weight) for weight in pattern])[source_index % len(pattern)],
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document sample, with ``epoch``, ``shard``, ``place`` (in-shard sort key) and ``words``.

    An unsampled document has a single row with 0 words. Every row also has ``row_no`` (which distinguishes duplicate
    rows of ``docs``), ``doc_id``, ``size``, ``source``, ``source_size`` and ``target``.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are not sampled. Null is
    treated as a regular source. Null and blank texts have size 0 and are never sampled. Duplicate rows count as
    separate documents. Sampling depends on the rows, weights and settings, not on row order or partitioning. Long
    texts count in full, other columns only break ties, and empty input returns no rows.
    """
    return _plan_samples(
        docs, weights, settings, id_column, source_column, text_column
    )[0].drop("row_key")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return a row of ``docs`` per ``plan_mix`` sample, in training order: by ``shard``, shuffled within each shard.

    Adds ``shard`` and ``epoch``, replacing any existing columns with those names.
    """
    plan, n_shards = _plan_samples(
        docs, weights, settings, id_column, source_column, text_column
    )
    samples = plan.filter(F.col("words") > 0).select(
        "row_key", "size", "words", "epoch", "shard", "place"
    )
    keyed_docs = docs.select(
        _row_key(docs, id_column), F.struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    mixed = keyed_docs.join(samples.hint("merge"), "row_key")

    n_partitions = min(n_shards, SHUFFLE_PARTITIONS.of(docs.sparkSession))
    partitioned = mixed.repartitionById(
        n_partitions, int_div(F.col("shard") * n_partitions, n_shards).cast("int")
    )
    columns = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in ("shard", "epoch")
    }
    if not settings.whole_documents:
        truncated = F.regexp_substr(
            columns[text_column], F.format_string(r"\A(?:\s*+\S++){%d}+", "words")
        )
        columns[text_column] = F.when(
            F.col("words") < F.col("size"), truncated
        ).otherwise(columns[text_column])
    ordered = partitioned.sortWithinPartitions("shard", "place")
    return ordered.select(
        *(column.alias(name) for name, column in columns.items()), "shard", "epoch"
    )


def _plan_samples(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings,
    id_column: str,
    source_column: str,
    text_column: str,
) -> tuple[DataFrame, int]:
    """Return the sampling plan and the shard count. Sources are wrapped in a struct to make joins null-safe."""
    doc_sizes = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        _row_key(docs, id_column),
        F.struct(F.col(source_column).alias("name")).alias("source"),
        F.zeroifnull(F.regexp_count(text_column, F.lit(WORD_PATTERN)))
        .cast("bigint")
        .alias("size"),
        F.xxhash64(F.lit(settings.seed), id_column, text_column).alias("lot"),
    )
    doc_sizes = checkpoint(doc_sizes)
    targets, total_words = checkpoint_and_aggregate(
        _compute_source_targets(doc_sizes, weights, settings),
        F.zeroifnull(F.sum("target")),
    )
    n_shards = max(settings.min_shards, math.ceil(total_words / settings.shard_words))

    size = F.col("size")
    source_size = F.col("source_size")
    target_words = F.round("target").cast("bigint")
    threshold = F.col("words_before") + (size / 2 if settings.whole_documents else 0)
    n_epochs = F.when(size > 0, F.ceil((target_words - threshold) / source_size))
    samples = _with_word_offsets(doc_sizes, targets).select(
        "*", F.explode_outer(indices(n_epochs)).alias("epoch")
    )
    offset = F.col("epoch") * source_size + F.col("words_before")
    samples = samples.withColumn("block", int_div(offset, settings.block_words))

    quotas = targets.select(
        "source", F.ceil(target_words / settings.block_words).alias("quota")
    )
    # Give unsampled documents distinct negative blocks to avoid join skew: a source's null blocks would share one task.
    samples = samples.withColumn("block", F.coalesce("block", -1 - F.col("row_no")))
    sharded = samples.join(
        assign_blocks_to_shards(quotas, n_shards, settings.seed).hint("merge"),
        ["source", "block"],
        "left",
    )
    is_sampled = F.col("shard").isNotNull()
    n_words = size if settings.whole_documents else F.least(size, target_words - offset)
    plan = sharded.select(
        "row_no",
        "row_key",
        "row_key.doc_id",
        "size",
        F.col("source.name").alias("source"),
        "source_size",
        "target",
        "epoch",
        "shard",
        F.when(is_sampled, F.xxhash64("lot", offset)).alias("place"),
        F.when(is_sampled, n_words).otherwise(0).alias("words"),
    )
    return plan, n_shards


def _row_key(docs: DataFrame, id_column: str) -> Column:
    """Build a join key from the id and content hash, so that rows with null or duplicate ids can be matched."""
    return F.struct(
        F.col(id_column).alias("doc_id"), content_hash(docs).alias("content")
    ).alias("row_key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each ``source_size`` and ``target`` by water-filling: weight times a common level, up to a cap.

    Sources reach their caps in ascending order of cap / weight. Assuming the first k are capped gives a lower bound on
    the level that is exact for the correct k, so the level is the maximum over all k.
    """
    grouped_weights = weights.groupBy(
        F.struct(F.col("source").alias("name")).alias("source")
    )
    positive_weights = grouped_weights.agg(
        F.max("weight").cast("double").alias("weight")
    ).filter(F.col("weight") > 0)
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(positive_weights, "source", "left")
    )
    cap = F.col("source_size") * float(settings.max_epochs)
    weight = F.col("weight")
    window = Window.orderBy(cap / weight, "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = F.sum(F.when(weight > 0, cap)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining = F.sum("source_size").over(full_window) * float(
        settings.volume
    ) - F.zeroifnull(allocated)
    levels = sources.withColumn(
        "level",
        remaining
        / F.sum(weight).over(window.rowsBetween(0, Window.unboundedFollowing)),
    )
    target = F.when(
        weight > 0, F.least(cap, weight * F.max("level").over(full_window))
    ).otherwise(0.0)
    return levels.select("source", "source_size", target.alias("target"))


def _with_word_offsets(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the source's target and ``words_before``, the exclusive prefix sum of sizes ordered by the ``lot`` hash.

    The leading bits of the hash split each source into about four buckets (``stretch``) per partition. The prefix sum
    is computed within each bucket, then offset by the total of the preceding buckets (``carry``).
    """

    def exclusive_prefix_sum(
        partition_columns: list[str], *order_columns: str
    ) -> Column:
        preceding_rows = (
            Window.partitionBy(*partition_columns)
            .orderBy(*order_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("size").over(preceding_rows))

    bucket_bits = SHUFFLE_PARTITIONS.of(doc_sizes.sparkSession).bit_length() + 2
    bucketed = doc_sizes.withColumn("stretch", F.shiftright("lot", 64 - bucket_bits))
    bucket_sizes = (
        bucketed.groupBy("source", "stretch")
        .agg(F.sum("size").alias("size"))
        .join(targets.hint("merge"), "source")
    )
    bucket_offsets = bucket_sizes.withColumn(
        "carry", exclusive_prefix_sum(["source"], "stretch")
    ).drop("size")
    bucketed = bucketed.join(bucket_offsets.hint("merge"), ["source", "stretch"])
    return bucketed.withColumn(
        "words_before",
        F.col("carry") + exclusive_prefix_sum(["source", "stretch"], "lot", "row_key"),
    )
