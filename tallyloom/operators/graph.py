"""Breadth-first search over an edge table with ``src`` and ``dst``. Node tables have a ``node_id``.

There is no depth limit. Every level is checkpointed, so query plans stay short and losing an executor only
requires recomputing one level.
"""

import logging
from collections.abc import Iterator
from contextlib import closing
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.frames import union_all
from tallyloom.operators.skew import Measured, KeySalter, lookup_join
from tallyloom.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS
from tallyloom.storage.scratch import checkpoint

_log = logging.getLogger(__name__)

# Maximum number of levels unioned or joined in one query plan before the result is checkpointed.
_LEVELS_PER_PLAN = 24

# Recently visited nodes are broadcast together, up to this fraction of the broadcast threshold.
_RECENT_SHARE = 1 / 16


class _BfsLevel(NamedTuple):
    """The BFS frontier at one depth, plus all nodes visited so far."""

    nodes: Measured
    visited: list[DataFrame]


class _VisitedSet:
    """Visited nodes, stored so that an anti-join against them shuffles only the candidate nodes.

    Recent levels are broadcast. Older ones are cached as runs, partitioned and sorted by node, which a sort-merge
    join reads without a shuffle. Compaction is size-tiered, so each node is rewritten a logarithmic number of times.
    """

    def __init__(self):
        self._recent: list[Measured] = []
        self._runs: list[tuple[Measured, DataFrame]] = []

    @property
    def parts(self) -> list[DataFrame]:
        return [part.rows for part in (*self._recent, *(run for run, _ in self._runs))]

    def add(self, level: Measured) -> None:
        spark = level.rows.sparkSession
        self._recent.append(level.reduced_to(level.rows.select("node_id", "hops")))
        if _total_bytes(self._recent) > _RECENT_SHARE * BROADCAST_BYTES.of(spark):
            to_compact, self._recent = self._recent, []
            while self._runs and self._runs[-1][0].size_bytes <= 2 * _total_bytes(
                to_compact
            ):
                run, cached_df = self._runs.pop()
                cached_df.unpersist()
                to_compact.append(run)
            run = _union_and_checkpoint(to_compact, SHUFFLE_PARTITIONS.of(spark))
            nodes = run.rows.select("node_id").repartition(
                SHUFFLE_PARTITIONS.of(spark), "node_id"
            )
            self._runs.append((run, nodes.sortWithinPartitions("node_id").persist()))
        elif len(self._recent) == _LEVELS_PER_PLAN:
            self._recent = [_union_and_checkpoint(self._recent, 1)]

    def first_visits(self, neighbours: DataFrame) -> DataFrame:
        """Return each unvisited ``node_id`` in ``neighbours`` with its minimum ``step``.

        Partial aggregation deduplicates high-degree nodes before the shuffle.
        """
        if self._recent:
            recent_nodes = (
                union_all(part.rows for part in self._recent)
                .select("node_id")
                .coalesce(1)
            )
            neighbours = neighbours.join(
                F.broadcast(recent_nodes), "node_id", "left_anti"
            )
        candidates = neighbours.groupBy("node_id").agg(F.min("step").alias("step"))
        for _, nodes in self._runs:
            candidates = candidates.join(nodes.hint("merge"), "node_id", "left_anti")
        return candidates

    def close(self) -> None:
        for _, nodes in self._runs:
            nodes.unpersist()


class _OutgoingEdges:
    """Edges keyed by source ``node_id``, cached for one join per level and shuffled at most once.

    Small frontiers are broadcast. The first large frontier triggers a repartition of the edges by source, with hot
    keys salted; after that only the frontiers are shuffled.
    """

    def __init__(self, edges: DataFrame):
        self._cached = [edges.persist()]
        self._salting = None

    def of(self, frontier: Measured) -> DataFrame:
        """Return the outgoing edges of the nodes in ``frontier``."""
        edges = self._cached[0]
        nodes = frontier.rows.select("node_id")
        if frontier.is_small:
            return edges.join(F.broadcast(nodes), "node_id", "left_semi")
        if self._salting is None:
            self._salting = KeySalter(edges, ["node_id"])
            keys = self._salting.keys
            self._cached.append(
                self._salting.scatter(edges)
                .repartition(*keys)
                .sortWithinPartitions(keys)
                .persist()
            )
        return self._cached[1].join(
            self._salting.replicate(nodes).hint("merge"),
            self._salting.keys,
            "left_semi",
        )

    def close(self) -> None:
        for edges in reversed(self._cached):
            edges.unpersist()


def hop_counts(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every ``node_id`` reachable from ``sources``, including the sources, with its minimum ``hops``."""
    *_, last_level = _breadth_first_search(
        edges.select("src", "dst"), sources, step=F.lit(0)
    )
    return union_all(last_level.visited)


def shortest_paths(
    edges: DataFrame, sources: DataFrame, goals: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Return the ``hops``, ``path_nodes`` and edge ``path_labels`` of a shortest path to each reachable ``goal_id``.

    Edges also need a ``label``. Ties are broken at each step by the smallest parent node, then the smallest label.
    With ``nearest_only``, the search stops at the first level that contains a goal. Each node stores only its parent
    and incoming edge label, and paths are reconstructed by backtracking from the goals only.
    """
    goals = goals.select("node_id").distinct()
    step = F.struct(F.col("node_id").alias("parent"), "label")
    levels = []
    with closing(
        _breadth_first_search(edges.select("src", "dst", "label"), sources, step)
    ) as bfs:
        for level in bfs:
            levels.append(level.nodes)
            if (
                nearest_only
                and not lookup_join(
                    goals, level.nodes, ["node_id"], "left_semi"
                ).isEmpty()
            ):
                break

    hops = F.size("path") - 1
    paths_df = _reconstruct_paths(goals, levels).filter(hops >= 0)
    return paths_df.select(
        "goal_id",
        hops.alias("hops"),
        F.col("path.node_id").alias("path_nodes"),
        F.slice("path.label", 2, hops).alias("path_labels"),
    )


def _reconstruct_paths(goals: DataFrame, levels: list[Measured]) -> DataFrame:
    """Build each goal's ``path`` of nodes and incoming edge labels. The path is empty if the goal was not reached."""
    paths_df = goals.select(
        "node_id",
        F.col("node_id").alias("goal_id"),
        F.array().cast("array<struct<node_id: bigint, label: string>>").alias("path"),
    )
    extended_path = F.concat(F.array(F.struct("node_id", "step.label")), "path")
    path = (
        F.when(F.col("hops").isNotNull(), extended_path)
        .otherwise(F.col("path"))
        .alias("path")
    )
    head_node = F.coalesce("step.parent", "node_id").alias("node_id")
    joined_bytes = 0
    for n_joined, level in enumerate(reversed(levels), start=1):
        paths_df = lookup_join(paths_df, level, ["node_id"], "left").select(
            head_node, "goal_id", path
        )
        joined_bytes += level.size_bytes
        if n_joined % _LEVELS_PER_PLAN == 0 or joined_bytes > BROADCAST_BYTES.of(
            goals.sparkSession
        ):
            paths_df, joined_bytes = checkpoint(paths_df), 0
    return paths_df


def _breadth_first_search(
    edges: DataFrame, sources: DataFrame, step: Column
) -> Iterator[_BfsLevel]:
    """Yield the BFS levels in order of depth, starting with ``sources``.

    ``step`` is the value a node records from its incoming edge. If several edges reach it, the minimum is kept.
    """
    edges = edges.filter(F.col("dst").isNotNull()).withColumnRenamed("src", "node_id")
    null_step = F.lit(None).cast(edges.select(step).schema[0].dataType)

    level = Measured.of(
        sources.select("node_id")
        .dropna()
        .distinct()
        .withColumns({"hops": F.lit(0), "step": null_step})
    )
    with closing(_OutgoingEdges(edges)) as out_edges, closing(_VisitedSet()) as visited:
        for hops in count(1):
            visited.add(level)
            yield _BfsLevel(level, visited.parts)
            neighbours = out_edges.of(level).select("dst", step).toDF("node_id", "step")
            level = Measured.of(
                visited.first_visits(neighbours).withColumn("hops", F.lit(hops))
            )
            if not level.size_bytes:
                return
            _log.info(
                "level %d of the search holds about %d bytes", hops, level.size_bytes
            )


def _total_bytes(parts: list[Measured]) -> int:
    return sum(part.size_bytes for part in parts)


def _union_and_checkpoint(parts: list[Measured], max_partitions: int) -> Measured:
    if len(parts) == 1:
        return parts[0]
    return Measured(
        checkpoint(union_all(part.rows for part in parts).coalesce(max_partitions)),
        _total_bytes(parts),
    )
