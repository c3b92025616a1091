"""Near-duplicate detection by SimHash, with an exact Hamming search over a Gray-ordered hierarchical index.

Fingerprints are deduplicated first. Two that differ in at most d bits agree on r of d + r blocks, so one index is built
per band of r blocks, with the band's bits as the prefix. Larger tables use a larger r to keep the number of
fingerprints per band value low. Each index is a distributed sort by Gray rank, split into pages of bounded size. Pages
are the upper index nodes: Spark prunes page pairs by their common bit patterns, and a task searches each remaining
pair. This spreads a skewed band value over many tasks without missing any match.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.frames import with_columns_no_pushdown
from tallyloom.llm import gray_index
from tallyloom.llm.components import UnionFind, connected_components
from tallyloom.llm.relational import (
    ascii_lower,
    skew_safe_join,
    content_hash,
    indices,
    split_words,
)
from tallyloom.storage.scratch import checkpoint, checkpoint_and_count

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
PAGE_ROWS = 1 << 17

# Bands are widened, up to this many blocks, until the average fingerprint count per band value is below the row target.
_MAX_PAGES_PER_BAND = 3
_ROWS_PER_BAND_VALUE = 2_048

_PAGE_SCHEMA = (
    "band int, bits array<bigint>, nodes array<bigint>, mask bigint, pattern bigint"
)


def compute_simhashes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit ``fingerprint``, the bitwise majority of its shingles' XXH64 hashes.

    Only A to Z are lowercased. A text shorter than a shingle forms a single shingle; a null or blank text hashes to 0.
    """
    words, position = F.col("words"), F.col("at")
    rows = docs.select(F.col(id_column).cast("bigint"), text_column).toDF(
        "doc_id", "text"
    )
    # Sort first so that row numbers are deterministic across task retries.
    rows = rows.sortWithinPartitions("doc_id", "text").withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    rows = with_columns_no_pushdown(
        rows, words=F.transform(split_words("text"), ascii_lower)
    )
    starts = F.explode_outer(
        indices(
            F.greatest(
                F.size(words) - shingle_words + 1, F.least(F.size(words), F.lit(1))
            )
        )
    )
    shingle_hash = F.when(
        position.isNotNull(),
        F.xxhash64(F.concat_ws(" ", F.slice(words, position + 1, shingle_words))),
    ).otherwise(0)
    hashes = rows.withColumn("at", starts).select(
        "row_no", "doc_id", shingle_hash.alias("hash")
    )

    # Each sum packs the counts for two bits, one per 32-bit half. Shingles are aggregated map-side, before the shuffle.
    packed_sums = F.array(
        *(
            F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(1 << 32 | 1))
            for bit in range(32)
        )
    )
    bit_counts = hashes.groupBy("row_no", "doc_id").agg(
        packed_sums.alias("sums"), F.shiftright(F.count("*"), 1).alias("half")
    )

    def shift_in_majority_bits(acc: Column, packed_sum: Column) -> Column:
        low, high = (
            (count > F.col("half")).cast("bigint")
            for count in (packed_sum % (1 << 32), F.shiftright(packed_sum, 32))
        )
        return F.shiftleft(acc, 1).bitwiseOR(low).bitwiseOR(F.shiftleft(high, 32))

    return bit_counts.select(
        "doc_id",
        F.aggregate(
            F.reverse("sums"), F.lit(0).cast("bigint"), shift_in_majority_bits
        ).alias("fingerprint"),
    )


def cluster_by_simhash(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and blank texts have fingerprint 0
    and are clustered like any other. Duplicate rows each produce a result, and other columns are ignored. An id
    identifies one document, so rows with the same id should be duplicates. A row with a null id gets the component of
    an identical fingerprint, or null if there is none. Texts are never truncated, a tied bit is 0, and empty input
    returns no rows.
    """
    fingerprints = checkpoint(
        compute_simhashes(docs, id_column, text_column, shingle_words)
    )
    return cluster_by_hamming_distance(fingerprints, max_distance, page_rows)


def cluster_by_hamming_distance(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and 64-bit ``fingerprint``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    deduplicated = (
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna()
    )
    distinct_fingerprints, n_distinct = checkpoint_and_count(deduplicated)
    permutations, band_bits = _bands(n_distinct, max_distance)
    pages = checkpoint(_build_pages(distinct_fingerprints, permutations, page_rows))
    find_edges = partial(
        _find_similarity_edges, max_distance=max_distance, band_bits=band_bits
    )
    edges = _candidate_page_pairs(pages, max_distance, band_bits).mapInArrow(
        find_edges, "node bigint, neighbour bigint"
    )
    labelled = skew_safe_join(
        distinct_fingerprints, connected_components(edges), ["node"], "left"
    )
    labels = labelled.select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    return skew_safe_join(fingerprints, labels, ["fingerprint"], "left")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_simhash`` cluster. Rows with a null id are dropped.

    Null and blank texts fall in one cluster, and long texts are not truncated. Among rows with the same id, identical
    or not, the one with the smallest content hash is kept. All columns are preserved, and empty input returns no rows.
    """
    clusters = cluster_by_simhash(
        docs, id_column, text_column, shingle_words, max_distance
    )
    original_id = F.col("doc_id").cast(docs.schema[id_column].dataType)
    representative_ids = clusters.filter(
        F.col("doc_id") == F.col("component_id")
    ).select(original_id.alias("id"))
    # Duplicate rows are combined map-side, and the join reuses the aggregation's shuffle.
    deduplicated = (
        docs.groupBy(id_column)
        .agg(F.min_by(F.struct("*"), content_hash(docs)))
        .toDF("id", "row")
    )
    return deduplicated.join(
        representative_ids.hint("merge"), "id", "left_semi"
    ).select("row.*")


def _bands(n_distinct: int, max_distance: int) -> tuple[list[Column], int]:
    """Return one fingerprint permutation per band, with that band's blocks first, and the minimum band width in bits."""
    for n_blocks in range(
        max_distance + 1, min(64, max_distance + _MAX_PAGES_PER_BAND) + 1
    ):
        band_bits = (n_blocks - max_distance) * (64 // n_blocks)
        if n_distinct >> band_bits < _ROWS_PER_BAND_VALUE:
            break
    blocks = list(pairwise(64 * i // n_blocks for i in range(n_blocks + 1)))

    def append_block(acc: Column, block: tuple[int, int]) -> Column:
        low, high = block
        block_value = F.shiftrightunsigned(
            F.shiftleft("fingerprint", 64 - high), 64 - high + low
        )
        return F.shiftleft(acc, high - low).bitwiseOR(block_value)

    block_orders = (
        dict.fromkeys([*band, *blocks])
        for band in combinations(blocks, n_blocks - max_distance)
    )
    return [
        reduce(append_block, order, F.lit(0).cast("bigint")) for order in block_orders
    ], band_bits


def _build_pages(
    distinct_fingerprints: DataFrame, permutations: Sequence[Column], page_rows: int
) -> DataFrame:
    """Sort each band's fingerprints by Gray rank and split them into pages, recording each page's common bits."""
    rows = distinct_fingerprints.select(
        "node", F.posexplode(F.array(*permutations)).alias("band", "bits")
    )
    rows = rows.withColumn("gray_rank", F.col("bits"))
    rank = F.col("gray_rank")
    for shift in (1, 2, 4, 8, 16, 32):
        rows = rows.withColumn(
            "gray_rank", rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        )
    sorted_rows = rows.orderBy("band", "gray_rank").select("band", "bits", "node")
    return sorted_rows.mapInArrow(
        partial(_split_into_pages, page_rows=page_rows), _PAGE_SCHEMA
    )


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_rows: int
) -> Iterator[pa.RecordBatch]:
    def build_page(
        bands: np.ndarray, bits: np.ndarray, nodes: np.ndarray
    ) -> pa.RecordBatch:
        mask, pattern = (
            root_field.view(np.int64)
            for root_field in gray_index.build_index(bits.view(np.uint64))[-1]
        )
        columns = {"band": bands[:1].astype(np.int32), "bits": [bits], "nodes": [nodes]}
        return pa.record_batch({**columns, "mask": mask, "pattern": pattern})

    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [np.asarray(column) for column in batch.columns]])
        while (
            size := min(page_rows, np.searchsorted(buffer[0], buffer[0, 0], "right"))
        ) < buffer.shape[1]:
            yield build_page(*buffer[:, :size])
            buffer = buffer[:, size:]
    if buffer.size:
        yield build_page(*buffer)


def _candidate_page_pairs(
    pages: DataFrame, max_distance: int, band_bits: int
) -> DataFrame:
    """Return every single page, plus the page pairs that share a band value and whose bit patterns allow a match."""
    pages = pages.withColumn("page", F.struct("band", F.col("bits")[0].alias("first")))
    boundary_values = (
        F.shiftrightunsigned(F.element_at("bits", index), 64 - band_bits)
        for index in (1, -1)
    )
    boundaries = pages.select(
        "band",
        F.explode(F.array_distinct(F.array(*boundary_values))),
        "page",
        "mask",
        "pattern",
    )
    left = boundaries.toDF("band", "value", "page", "mask", "pattern")
    right = boundaries.toDF(
        "band", "value", "other_page", "other_mask", "other_pattern"
    )
    common_mask = F.col("mask").bitwiseAND(F.col("other_mask"))
    min_distance = F.bit_count(
        F.col("pattern").bitwiseXOR(F.col("other_pattern")).bitwiseAND(common_mask)
    )
    is_candidate = (F.col("page") < F.col("other_page")) & (
        min_distance <= max_distance
    )
    pairs = (
        left.join(right.hint("merge"), ["band", "value"])
        .filter(is_candidate)
        .select("page", "other_page")
    )
    contents = pages.select("page", "bits", "nodes")
    pairs = skew_safe_join(pairs, contents, ["page"])
    pairs = skew_safe_join(
        pairs, contents.toDF("other_page", "other_bits", "other_nodes"), ["other_page"]
    )
    repartitioned = pairs.repartition("page", "other_page").drop("other_page")
    return repartitioned.unionByName(contents, allowMissingColumns=True).select(
        "bits", "nodes", "other_bits", "other_nodes"
    )


def _find_similarity_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int, band_bits: int
) -> Iterator[pa.RecordBatch]:
    """For each page or page pair, yield a spanning forest of the fingerprint pairs within ``max_distance``."""
    band_mask = ((1 << band_bits) - 1) << (64 - band_bits)
    for batch in batches:
        for bits, nodes, other_bits, other_nodes in zip(*batch.columns):
            left = right = gray_index.build_index(
                np.asarray(bits.values).view(np.uint64)
            )
            ids, right_offset = np.asarray(nodes.values), 0
            if other_bits.is_valid:
                right = gray_index.build_index(
                    np.asarray(other_bits.values).view(np.uint64)
                )
                ids, right_offset = np.concatenate([ids, other_nodes.values]), len(ids)
            union_find = UnionFind(len(ids))
            for left_indices, right_indices in gray_index.find_hamming_pairs(
                left, right, max_distance, band_mask
            ):
                union_find.link(left_indices, right_indices + right_offset)
            min_ids = union_find.smallest(ids)
            yield pa.record_batch({"node": ids, "neighbour": min_ids}).filter(
                min_ids != ids
            )
