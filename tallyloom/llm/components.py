"""Connected components, computed first locally in the tasks that find the edges and then across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.relational import skew_safe_join
from tallyloom.storage.scratch import checkpoint_and_aggregate


class UnionFind:
    """Task-local union-find, which lets a task emit one edge per row instead of every matching pair."""

    def __init__(self, size: int):
        self._root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        root = self._root
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
        self._root = root

    def smallest(self, ids: np.ndarray) -> np.ndarray:
        """Return the minimum of ``ids`` within each row's component."""
        min_ids = ids.copy()
        np.minimum.at(min_ids, self._root, ids)
        return min_ids[self._root]


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each ``node`` connected to a smaller one by ``links`` (``node``, ``neighbour``).

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star around its
    smallest node. The edge count never grows, a chain of length n takes about log2(n) iterations, and every iteration
    is checkpointed. Minima are aggregated map-side and the joins are skew-safe, so giant components scale well.
    """
    edges = links.select(
        F.greatest("node", "neighbour").alias("high"),
        F.least("node", "neighbour").alias("low"),
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    while True:
        edges, n_edges = checkpoint_and_aggregate(edges.distinct(), F.count("*"))
        if not n_edges or _is_star_forest(edges):
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component_id")
            )
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return not degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).count()


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add the smallest neighbour of each edge's ``endpoint``, or null if that node has no smaller neighbour."""
    return skew_safe_join(
        edges,
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "lowest"),
        [endpoint],
        "left",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_min_neighbour(edges, "high").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )
