"""Fill seeded context windows with their nearest unused neighbours, processing all windows in parallel in each round.

A window row has a ``sequence_id``, its current token count (``filled``), the texts it contains (``held``), and its
seed's ``seed_no`` and ``shard``. An offer is a distinct candidate text with a ``text_no``, a ``shard``, the tokens to
place per copy (``tail``) and the tokens remaining across all copies (``left``). A placement assigns the next ``length``
of those tokens to a window at an ``offset``.

A seed is also a distinct text, with a ``seed_no``, ``shard`` and ``query``. One search serves all windows seeded by its
copies. A text without words issues no query.

In the first round each seed claims its top neighbours overall. Long texts score highly for every seed, so unsuccessful
seeds would keep competing for the same few. Texts are numbered by length, so later rounds instead claim the top
neighbour in each length band.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numeric import int_div
from tallyloom.llm.neighbour_index import NeighbourIndex
from tallyloom.llm.relational import (
    skew_safe_join,
    materialize,
    materialize_with_aggregate,
)
from tallyloom.operators.ordering import scan_in_order, sum_before

_log = logging.getLogger(__name__)

_PLACEMENT_COLUMNS = (
    "text_no",
    "tail",
    "left",
    "length",
    "sequence_id",
    "offset",
    "bm25",
)


def fill_windows(
    windows: DataFrame,
    seeds: DataFrame,
    offers: DataFrame,
    index: NeighbourIndex,
    window_size: int,
    max_rounds: int,
    depth: int,
    reach: int | None,
) -> Iterator[DataFrame]:
    """Yield each round's placements, then those of any remaining tokens. The windows must have enough capacity."""
    windows = materialize(windows, "windows")
    offers, n_remaining = materialize_with_aggregate(offers, "offers", F.sum("left"))
    for round_no in range(max_rounds):
        if not n_remaining:
            break
        seeds, n_query_terms = materialize_with_aggregate(
            seeds, "seeds", F.sum(F.array_size("query"))
        )
        if not n_query_terms:
            break
        index = index.reduced_to(offers, merge=reach is None)
        n_bands = depth if round_no else 1
        claims = _resolve_claims(
            index.search(seeds, n_query_terms, depth // n_bands, reach, n_bands),
            windows,
        )
        placements, n_placed = materialize_with_aggregate(
            _place_claims(claims, offers, window_size), "placements", F.sum("length")
        )
        if not n_placed:
            break
        _log.info("neighbours took %d of the %d tokens on offer", n_placed, n_remaining)
        yield placements
        windows = materialize(
            _update_open_windows(windows, placements, window_size), "windows"
        )
        seeds = seeds.join(
            windows.select("seed_no").distinct().hint("merge"), "seed_no", "semi"
        )
        offers = materialize(_update_remaining_offers(offers, placements), "offers")
        n_remaining = n_remaining - n_placed
    yield _pack_sequentially(windows, offers, window_size)


def _resolve_claims(neighbours: DataFrame, windows: DataFrame) -> DataFrame:
    """Assign each text to one window by best rank, then highest BM25 score, skipping windows that already contain it."""
    claims = skew_safe_join(
        windows.select("sequence_id", "seed_no", "filled", "held"),
        neighbours,
        ["seed_no"],
    )
    claims = claims.filter(~F.array_contains("held", F.col("text_no")))
    priority = F.struct(-F.col("rank"), "bm25", F.xxhash64("text_no", "sequence_id"))
    winner = F.max_by(
        F.struct("sequence_id", "filled", "rank", "bm25"), priority
    ).alias("winner")
    return claims.groupBy("text_no").agg(winner).select("text_no", "winner.*")


def _place_claims(claims: DataFrame, offers: DataFrame, window_size: int) -> DataFrame:
    """Place one copy of each assigned text in its window in rank order, splitting the text that overflows."""
    copy_length = (F.col("left") - 1) % F.col("tail") + 1
    running_total = F.sum(copy_length).over(
        Window.partitionBy("sequence_id").orderBy("rank")
    )
    with_offsets = claims.join(offers.hint("merge"), "text_no").withColumn(
        "offset", F.col("filled") + running_total - copy_length
    )
    length = F.least(copy_length, window_size - F.col("offset"))
    return (
        with_offsets.withColumn("length", length)
        .filter(length > 0)
        .select(*_PLACEMENT_COLUMNS)
    )


def _update_open_windows(
    windows: DataFrame, placements: DataFrame, window_size: int
) -> DataFrame:
    added = placements.groupBy("sequence_id").agg(
        F.sum("length").alias("added"), F.collect_list("text_no").alias("texts")
    )
    updates = {
        "filled": F.col("filled") + F.zeroifnull("added"),
        "held": F.coalesce(F.concat("held", "texts"), "held"),
    }
    updated = windows.join(added.hint("merge"), "sequence_id", "left").withColumns(
        updates
    )
    return updated.filter(F.col("filled") < window_size).select(windows.columns)


def _update_remaining_offers(offers: DataFrame, placements: DataFrame) -> DataFrame:
    updated = offers.join(
        placements.select("text_no", "length").hint("merge"), "text_no", "left"
    )
    return (
        updated.withColumn("left", F.col("left") - F.zeroifnull("length"))
        .filter("left > 0")
        .select(offers.columns)
    )


def _pack_sequentially(
    windows: DataFrame, offers: DataFrame, window_size: int
) -> DataFrame:
    """Pack the remaining offers into free window capacity with a binned interval join on their cumulative offsets."""

    def to_binned_intervals(
        df: DataFrame, sort_columns: list[str], length: Column, prefix: str
    ) -> DataFrame:
        with_offsets = scan_in_order(
            df, [], sort_columns, {f"{prefix}_start": sum_before(length)}
        )
        start = F.col(f"{prefix}_start")
        end = F.col(f"{prefix}_start") + length
        bins = F.explode(
            F.sequence(int_div(start, window_size), int_div(end - 1, window_size))
        )
        return (
            with_offsets.withColumn(f"{prefix}_end", end)
            .withColumn("cell", bins)
            .drop("shard")
        )

    free_space = windows.select("shard", "sequence_id", "filled")
    free_space = to_binned_intervals(
        free_space, ["shard", "sequence_id"], window_size - F.col("filled"), "room"
    )
    joined = free_space.join(
        to_binned_intervals(offers, ["shard", "text_no"], F.col("left"), "offer").hint(
            "merge"
        ),
        "cell",
    )
    start = F.greatest("room_start", "offer_start")
    end = F.least("room_end", "offer_end")
    overlap = {
        "left": F.col("offer_end") - start,
        "length": end - start,
        "offset": window_size - (F.col("room_end") - start),
        "bm25": F.lit(None).cast("float"),
    }
    return (
        joined.filter((start < end) & (int_div(start, window_size) == F.col("cell")))
        .withColumns(overlap)
        .select(*_PLACEMENT_COLUMNS)
    )
