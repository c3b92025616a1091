"""Reachability and shortest-path queries on the move graph."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import graph
from tallyloom.sources.moves import build_move_graph
from tallyloom.sources.tables import load


def bfs_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node reachable from a start node via valid moves, with its hop count."""
    edges, start_nodes, _ = build_move_graph(load(spark, data_dir, "moves"))
    return graph.hop_counts(edges, start_nodes)


def shortest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shortest path, by move count, to each reachable goal."""
    paths = graph.shortest_paths(*build_move_graph(load(spark, data_dir, "moves")))
    return paths.withColumnRenamed("path_labels", "path_moves")


def nearest_goal_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shortest paths to the nearest goals only, stopping the search as soon as a goal is reached."""
    paths = graph.shortest_paths(
        *build_move_graph(load(spark, data_dir, "moves")), nearest_only=True
    )
    return paths.withColumnRenamed("path_labels", "path_moves")
