"""Select the best root-to-leaf paths in reply trees using pointer jumping (iterated self-joins) in Spark SQL.

Each self-join doubles the distance of every message's ancestor pointer, so a tree of depth d needs about log2(d) joins.
This yields the path length and score for each leaf. The leaves are then ranked, and the selected paths are rebuilt
from the same jump tables, longest jump first. Only IDs and scores are joined, and the work is distributed across all
tasks regardless of tree size or fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.frames import union_all
from tallyloom.functions.numeric import is_finite
from tallyloom.llm.relational import skew_safe_join
from tallyloom.storage.scratch import checkpoint, checkpoint_and_aggregate

BRANCH_COLUMNS = ["tree_id", "leaf_id", "branch_rank", "branch_score"]

_SEGMENT_COLUMNS = ["tree_id", "message_id", "above", "length", "total"]


def best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``branches`` paths, or on all paths if ``branches`` is None.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` and ``score``. The result has ``tree_id``, ``leaf_id``,
    ``branch_rank`` (1-based), ``branch_score``, ``position`` (0 at the root) and ``message_id``. Branches are ranked by
    mean message score descending, then length descending, then leaf ID ascending.

    A message with a null or missing parent is a root. Null and non-finite scores count as 0. A null ``tree_id`` is
    treated as a regular tree. Rows with the same ID in a tree are deduplicated by keeping the minimum (parent, score).
    Messages with a null ID, and those in or descended from a cycle, are excluded.
    """
    grouped = messages.filter(F.col("message_id").isNotNull()).groupBy(
        "tree_id", "message_id"
    )
    edges = grouped.agg(F.min(F.struct("parent_id", "score")).alias("link")).select(
        "tree_id", "message_id", "link.*"
    )
    score = F.col("score").cast("double")
    finite_score = F.when(is_finite(score), score).otherwise(0.0)
    initial_segments = edges.select(
        "tree_id", "message_id", "parent_id", F.lit(1).cast("bigint"), finite_score
    )
    jump_tables = _build_jump_tables(initial_segments.toDF(*_SEGMENT_COLUMNS))

    reply_counts = (
        _filter_incomplete(jump_tables[0])
        .groupBy("tree_id", "above")
        .count()
        .toDF("tree_id", "message_id", "n_replies")
    )
    # An anti join would be pushed down into every branch of the union, rescanning all parents for each one.
    root_paths = skew_safe_join(
        union_all(map(_filter_complete, jump_tables)),
        reply_counts,
        ["tree_id", "message_id"],
        "left",
    )
    leaves = root_paths.filter(F.isnull("n_replies")).withColumn(
        "branch_score", F.col("total") / F.col("length")
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("branch_score"), F.desc("length"), "message_id"
    )
    ranked = leaves.withColumn("branch_rank", F.row_number().over(rank_window))
    top_leaves = (
        ranked if branches is None else ranked.filter(F.col("branch_rank") <= branches)
    )
    return _expand_paths(top_leaves, jump_tables[:-1])


def _filter_complete(stretches: DataFrame) -> DataFrame:
    return stretches.filter(F.col("above").isNull())


def _filter_incomplete(stretches: DataFrame) -> DataFrame:
    return stretches.filter(F.col("above").isNotNull())


def _build_jump_tables(stretches: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table i holds path segments of up to 2**i messages leading toward the root.

    Each table has one segment per message not completed in an earlier table. A segment has a ``length``, a ``total``
    score and the next ancestor (``above``), which is null once the segment includes the root and is complete.
    If an iteration completes no segments, only cycles remain.
    """
    stretches, n_incomplete = checkpoint_and_aggregate(stretches, F.count("above"))
    jump_tables = [stretches]
    lookup = stretches
    prev_n_incomplete = None
    while n_incomplete not in (0, prev_n_incomplete):
        lookup = lookup.toDF("tree_id", "above", "further", "more_length", "more_total")
        joined = skew_safe_join(
            _filter_incomplete(jump_tables[-1]), lookup, ["tree_id", "above"], "left"
        )
        prev_n_incomplete, (joined, n_incomplete) = (
            n_incomplete,
            checkpoint_and_aggregate(joined, F.count("further")),
        )
        sum_exprs = (
            F.col(name) + F.zeroifnull(f"more_{name}") for name in ("length", "total")
        )
        jump_tables.append(
            joined.select("tree_id", "message_id", "further", *sum_exprs).toDF(
                *_SEGMENT_COLUMNS
            )
        )
        # Of the previously completed segments, only those matched by this join can match in a later iteration.
        lookup = jump_tables[-1].union(
            joined.filter(F.col("further").isNull()).select(lookup.columns).distinct()
        )
    return jump_tables


def _expand_paths(leaves: DataFrame, jump_tables: Sequence[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per message on its path to the root.

    Every distance from a leaf has a unique binary representation, so each ancestor is reached exactly once. A path
    enters the joins only once the jump size fits its length, so one deep tree does not slow down the others.
    """
    position = F.col("position")
    leaves = leaves.withColumns(
        {"leaf_id": F.col("message_id"), "position": F.col("length") - 1}
    )
    pending = checkpoint(leaves.select(*BRANCH_COLUMNS, "position", "message_id"))
    paths = pending.filter(F.lit(False))
    for level, segments in reversed(list(enumerate(jump_tables))):
        paths = paths.union(pending.filter(position >= 2**level))
        pending = pending.filter(position < 2**level)
        jumps = _filter_incomplete(segments).select("tree_id", "message_id", "above")
        ancestor = F.struct(
            (position - 2**level).alias("position"), F.col("above").alias("message_id")
        )
        path_nodes = F.filter(
            F.array(F.struct("position", "message_id"), ancestor),
            lambda node: node.position >= 0,
        )
        paths = skew_safe_join(paths, jumps, ["tree_id", "message_id"], "left").select(
            *BRANCH_COLUMNS, F.inline(path_nodes)
        )
    return paths.union(pending)
