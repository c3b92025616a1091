"""Exact, skew-tolerant similarity join between the members of each multi-index cell and the vectors that probe it.

Neighbouring cells are grouped into tiles. A vector is shuffled to a tile once, with the list of cells it probes there.
Dense clusters of near-duplicates skip pairwise comparison. Vectors within half the threshold angle of a cell's
centroid (its core) all match each other, and no vector beyond 1.5 times that angle can match any of them.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import int_div
from tallyloom.kernels.arrays import from_matrix
from tallyloom.llm.multi_index import MultiIndex, unit_vectors
from tallyloom.llm.relational import materialize_with_aggregate
from tallyloom.llm.tile_comparison import tiled_similarity_join
from tallyloom.operators.skew import Measured, lookup_join
from tallyloom.storage.scratch import checkpoint

# Vectors of different dimensions never share a cell.
_CELL_KEY = ["length", "cell"]
_VECTOR_COLUMNS = ["node", "copies", "vector", "length", "home"]

# The ``match`` value of ordinary tiles. Each hot cell is its own tile, with ``match`` values starting at 0.
_ORDINARY = -1

# An ordinary tile is split once its member or probe count reaches these multiples of its target size.
_MIN_MEMBERS_TO_SPLIT = 2
_MIN_PROBES_TO_SPLIT = 32

# Safety margin on the cosine bounds to absorb floating-point error.
_EPSILON = 1e-9


def find_verified_edges(
    distinct_df: DataFrame,
    index: MultiIndex,
    threshold: float,
    block_rows: int,
    tile_values: int,
) -> DataFrame:
    """Return edges that preserve the connected components of the similarity graph.

    Summing ``n_links`` per ``node`` gives the number of copies of other vectors that it matches.

    ``distinct_df`` has one row per ``vector``, with its ``node`` id and its number of ``copies``. The members of a tile
    have about ``tile_values`` vector components in total. A cell with more than ``block_rows`` members is a hot cell.
    """
    assigned, n_values = materialize_with_aggregate(
        _assign_cells(distinct_df, index), "placed-vectors", F.sum("length")
    )
    cells_per_tile = math.ceil(
        len(index.first) ** 2 / math.ceil(n_values / tile_values)
    )
    tile_rows = F.ceil(tile_values / F.col("length"))
    is_ordinary = F.col("match") == _ORDINARY
    split_limits = [
        F.when(is_ordinary, n * tile_rows).otherwise(block_rows)
        for n in (_MIN_MEMBERS_TO_SPLIT, _MIN_PROBES_TO_SPLIT)
    ]

    members = assigned.withColumn("cell", F.col("home"))
    hot_cells = Measured.of(
        members.groupBy(_CELL_KEY)
        .count()
        .filter(F.col("count") > block_rows)
        .drop("count")
    )
    if not hot_cells.size_bytes:
        return tiled_similarity_join(
            _explode_to_tiles(assigned, cells_per_tile, F.lit(True)),
            threshold,
            *split_limits,
        )

    centroids = Measured.of(_cell_centroids(lookup_join(members, hot_cells, _CELL_KEY)))
    probes = assigned.select(*_VECTOR_COLUMNS, F.explode("cells").alias("cell"))
    hot_probes = lookup_join(
        lookup_join(probes, hot_cells, _CELL_KEY), centroids, _CELL_KEY
    )
    hot_probes = checkpoint(
        hot_probes.withColumn("nearness", _cosine("vector", "middle")).drop("middle")
    )
    angle = math.acos(threshold)
    in_core = F.col("nearness") >= math.cos(angle / 2) + _EPSILON
    in_fringe = ~in_core & (
        F.col("nearness") >= math.cos(min(math.pi, 1.5 * angle)) - _EPSILON
    )

    hot_flags = hot_cells.reduced_to(
        centroids.rows.select(*_CELL_KEY, F.lit(True).alias("in_crowd"))
    )
    ordinary_tiles = _explode_to_tiles(
        lookup_join(members, hot_flags, _CELL_KEY, "left"),
        cells_per_tile,
        F.isnull("in_crowd"),
    )
    edges = tiled_similarity_join(
        ordinary_tiles.unionByName(
            _hot_cell_comparisons(hot_probes, in_core, in_fringe)
        ),
        threshold,
        *split_limits,
    )
    return edges.union(_core_edges(hot_probes.filter(in_core)))


def _assign_cells(distinct_df: DataFrame, index: MultiIndex) -> DataFrame:
    """Add each vector's ``length``, ``home`` cell and probed ``cells``: its home and nearby cells with higher ids."""

    @F.arrow_udf("array<bigint>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        cells = np.empty((len(vectors), index.probes), np.int64)
        for indices, normalized in unit_vectors(vectors):
            cells[indices] = index.nearest_cells(normalized)
        return from_matrix(cells)

    home = F.col("cells")[0]
    new_columns = {
        "length": F.size("vector"),
        "home": home,
        "cells": F.filter("cells", lambda cell: cell >= home),
    }
    return distinct_df.withColumn("cells", nearest_cells("vector")).withColumns(
        new_columns
    )


def _explode_to_tiles(
    assigned: DataFrame, cells_per_tile: int, can_be_member: Column
) -> DataFrame:
    """Explode each vector into one row per tile in which it probes a cell."""

    def tile_id(cell: Column) -> Column:
        return int_div(cell, cells_per_tile)

    return assigned.withColumn(
        "tile", F.explode(F.array_distinct(F.transform("cells", tile_id)))
    ).select(
        *_VECTOR_COLUMNS,
        "tile",
        F.lit(_ORDINARY).alias("match"),
        (can_be_member & (tile_id(F.col("home")) == F.col("tile"))).alias("resides"),
        F.filter("cells", lambda cell: tile_id(cell) == F.col("tile")).alias("visits"),
    )


def _hot_cell_comparisons(
    hot_probes: DataFrame, in_core: Column, in_fringe: Column
) -> DataFrame:
    """Build tile rows for the comparisons that a hot cell still needs: non-core vs. non-core and core vs. fringe."""
    conditions = (~in_core, ~in_core), (in_core, in_fringe), (in_fringe, in_core)
    roles = (
        F.struct(_is_home_cell() & member, F.when(probe, F.array("cell")))
        for member, probe in conditions
    )
    roles = F.array(*roles).cast(
        "array<struct<resides: boolean, visits: array<bigint>>>"
    )
    exploded = hot_probes.select(
        *_VECTOR_COLUMNS,
        F.col("cell").alias("tile"),
        F.posexplode(roles).alias("match", "role"),
    )
    return exploded.select(*_VECTOR_COLUMNS, "tile", "match", "role.*")


def _is_home_cell() -> Column:
    return F.col("cell") == F.col("home")


def _cell_centroids(members: DataFrame) -> DataFrame:
    """Return each cell's mean direction, if nonzero. Any direction would give the same edges, at a higher cost."""
    scaled = members.withColumn(
        "largest", F.greatest(F.array_max("vector"), -F.array_min("vector"))
    )
    components = scaled.select(
        *_CELL_KEY, "largest", F.posexplode("vector").alias("axis", "value")
    )
    sums = components.groupBy(*_CELL_KEY, "axis").agg(
        F.sum(F.col("value") / F.col("largest")).alias("total")
    )
    centroids = sums.groupBy(_CELL_KEY).agg(
        F.sort_array(F.collect_list(F.struct("axis", "total"))).total.alias("middle")
    )
    return centroids.filter(F.exists("middle", lambda total: total != 0))


def _cosine(left: str, right: str) -> Column:
    @F.arrow_udf("double")
    def cosine(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        cosines = np.empty(len(left_vectors))
        for (indices, left_units), (_, right_units) in zip(
            unit_vectors(left_vectors), unit_vectors(right_vectors)
        ):
            cosines[indices] = (left_units * right_units).sum(axis=1)
        return pa.array(cosines)

    return cosine(left, right)


def _core_edges(core_df: DataFrame) -> DataFrame:
    """Derive core edges from counts alone, since each cell member in a core matches every other vector in that core.

    A vector in several cores gets an edge to only one hub. That hub gets edges to the other hubs, which may repeat.
    """
    core_nodes = core_df.drop("vector")
    copies = F.col("copies")
    totals = core_nodes.groupBy(_CELL_KEY).agg(
        F.sum(copies).alias("everyone"),
        F.sum(F.when(_is_home_cell(), copies)).alias("residents"),
        F.min(F.when(_is_home_cell(), F.col("node"))).alias("hub"),
    )
    n_links = F.when(_is_home_cell(), F.col("everyone") - copies).otherwise(
        F.zeroifnull("residents")
    )
    by_node = lookup_join(core_nodes, Measured.of(totals), _CELL_KEY).groupBy("node")
    by_node = by_node.agg(
        F.sum(n_links).alias("n_links"), F.collect_set("hub").alias("hubs")
    )
    edges = by_node.withColumn(
        "tied", F.explode(F.array_union(F.array("node"), "hubs"))
    )
    link_count = F.when(F.col("tied") == F.col("node"), F.col("n_links")).otherwise(0)
    return edges.select("tied", F.array_min("hubs"), link_count).toDF(
        "node", "neighbour", "n_links"
    )
