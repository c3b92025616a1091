"""Build a search graph from a log of moves between states."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Valid destination tiles. Moves onto any other tile are not allowed.
OPEN, START, GOAL = "o", "S", "T"

UNKNOWN_LABEL = "?"


class MoveGraph(NamedTuple):
    edges: DataFrame
    starts: DataFrame
    goals: DataFrame


def build_move_graph(moves: DataFrame) -> MoveGraph:
    """Return the valid moves as labelled edges, plus the destination nodes of moves onto start and goal tiles."""
    tile = F.col("tile")
    valid_moves = moves.filter(F.col("dst").isNotNull() & tile.isin(OPEN, START, GOAL))
    edges = valid_moves.select(
        "src", "dst", F.coalesce("move_label", F.lit(UNKNOWN_LABEL)).alias("label")
    )
    starts, goals = (
        valid_moves.filter(tile == tile_type).select(F.col("dst").alias("node_id"))
        for tile_type in (START, GOAL)
    )
    return MoveGraph(edges, starts, goals)
