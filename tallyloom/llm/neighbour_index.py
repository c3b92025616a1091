"""A sharded BM25 index of tokenised texts for nearest-neighbour search, using a text's full content as its query.

Texts are sharded by their most frequent word, which separates languages, and the inverted index is built once. During
a search, each task holds a block of seed queries in memory, streams a set of shards, and emits only its top hits. Both
blocks and shard sets are bounded in size. The index is replicated for each block, so only a few blocks run at a time.

Each shard adds a fixed cost per query, however few texts it still holds, so shards can be merged as they shrink.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.frames import arrow_schema, union_all
from tallyloom.functions.numeric import int_div
from tallyloom.llm import bm25
from tallyloom.llm.relational import skew_safe_join, indices, materialize
from tallyloom.llm.text_batches import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    release_memory,
    iter_batch_slices,
    to_binary,
)
from tallyloom.llm.tokenization import TokenRuns, WordBoundaryFlags
from tallyloom.session import configured

_SHARD_SCHEMA = "shard int, text_nos binary, lengths array<int>, terms binary, sizes binary, texts binary, counts binary"
_HITS_SCHEMA = "seed_no bigint, scores binary, text_nos binary"
_RANKED_SCHEMA = "seed_no bigint, text_no bigint, rank int, bm25 float"

# Approximate number of query terms that a shard processes in one block of seeds.
_TERMS_PER_BLOCK = 1 << 22

# Limit the input size of each task and the number of index replicas held in shuffle files.
_SHARDS_PER_SET = 32
_BLOCK_BATCH_SIZE = 2

# Maximum number of original shards merged into one. A single task processes them all, even if they are still full.
_MAX_SPAN = 8

# An index row can be many megabytes, so searches use small Arrow batches.
_SHARD_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}

# Queries are replicated to many shards, so each term packs its IDF into its low bits, in fixed point with this scale.
IDF_SCALE = 2_048


@dataclass(frozen=True)
class NeighbourIndex:
    """An inverted index with a row of postings per shard. Shard IDs are below ``n_shards``, text IDs below ``n_numbers``."""

    shards: DataFrame
    n_shards: int
    n_numbers: int
    n_texts: int
    mean_length: float
    marks: WordBoundaryFlags
    # Number of consecutive original shards that each current shard covers.
    span: int = 1

    @classmethod
    def of(
        cls, texts: DataFrame, n_shards: int, n_numbers: int, marks: WordBoundaryFlags
    ) -> "NeighbourIndex":
        """Build an index from ``shard``, ``text_no`` and token ``ids`` columns. A shard holds at most 65,536 texts."""
        schema = arrow_schema(_SHARD_SCHEMA)

        def build_postings(rows: pa.Table) -> pa.Table:
            lengths, occurrences = [], []
            rows = rows.sort_by("text_no")
            for chunk in iter_batch_slices(rows["ids"]):
                terms, offsets = _terms(rows["ids"][chunk], marks)
                lengths.append(np.diff(offsets))
                occurrences.append(
                    terms << bm25.TEXT_BITS
                    | np.repeat(np.arange(chunk.start, chunk.stop), lengths[-1])
                )
            occurrences = np.concatenate(occurrences)
            lengths = np.concatenate(lengths)
            shard_id = rows["shard"][0].as_py()
            text_nos = np.asarray(rows["text_no"])
            return pa.table(
                _serialize_shard(
                    shard_id, text_nos, lengths, bm25.Shard.of(occurrences), schema
                )
            )

        grouped = (
            texts.select("shard", "text_no", "ids")
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
        )
        shards = materialize(
            grouped.applyInArrow(build_postings, _SHARD_SCHEMA), "postings"
        )
        text_lengths = shards.select(F.explode("lengths").alias("length"))
        n_texts, mean_length = text_lengths.agg(F.count("*"), F.avg("length")).first()
        return cls(shards, n_shards, n_numbers, n_texts, mean_length or 1, marks)

    def queries(self, texts: DataFrame) -> DataFrame:
        """Build a ``query`` of distinct terms and their IDFs for each indexed ``text_no`` whose ``ids`` contain a word."""
        extract_terms = partial(_distinct_terms, marks=self.marks)
        query_terms = texts.select("text_no", "ids").mapInArrow(
            extract_terms, "text_no bigint, term bigint"
        )
        posting_sizes = self.shards.select("terms", "sizes").mapInArrow(
            _posting_list_sizes, "term bigint, size int"
        )
        idf = F.log1p((self.n_texts - F.sum("size") + 0.5) / (F.sum("size") + 0.5))
        weighted = skew_safe_join(
            query_terms,
            posting_sizes.groupBy("term").agg(F.ceil(idf * IDF_SCALE).alias("idf")),
            ["term"],
        )
        query = F.sort_array(
            F.collect_list(F.shiftleft("term", bm25.TEXT_BITS) + F.col("idf"))
        )
        return weighted.groupBy("text_no").agg(query.alias("query"))

    def reduced_to(self, texts: DataFrame, merge: bool = False) -> "NeighbourIndex":
        """Return the index filtered to the given ``shard`` and ``text_no`` pairs. Scores are unchanged.

        With ``merge``, consecutive shards that have shrunk are compacted into shards of about the original size. A
        merged shard counts as one shard towards a search's ``reach``.
        """
        full_size = self.n_texts / (self.n_shards * self.span)
        max_factor = min(_MAX_SPAN // self.span, self.n_shards)
        factor = (
            int(
                np.clip(
                    full_size * self.n_shards / max(1, texts.count()), 1, max_factor
                )
            )
            if merge and max_factor > 1
            else 1
        )
        retained = texts.groupBy(_merged_shard_id(self.span).alias("shard")).agg(
            F.collect_list("text_no").alias("kept")
        )
        n_shards = math.ceil(self.n_shards / factor)
        join_inputs = (self.shards, retained)
        shards, retained = (
            df.withColumn("into", _merged_shard_id(factor)).repartitionById(
                n_shards, "into"
            )
            for df in join_inputs
        )
        joined = shards.join(retained.hint("shuffle_hash"), ["into", "shard"])
        compact = partial(
            _compact_shards,
            most_words=full_size * self.mean_length,
            schema=arrow_schema(_SHARD_SCHEMA),
        )
        with configured(texts.sparkSession, _SHARD_BATCH_CONF):
            compacted = materialize(
                joined.mapInArrow(compact, _SHARD_SCHEMA), "postings"
            )
        return replace(
            self, shards=compacted, n_shards=n_shards, span=self.span * factor
        )

    def search(
        self,
        seeds: DataFrame,
        n_terms: int,
        depth: int,
        reach: int | None,
        n_bands: int = 1,
    ) -> DataFrame:
        """Return the top ``depth`` neighbours of each ``seed_no`` as ``text_no``, zero-based ``rank`` and ``bm25`` score.

        Each seed has a ``query`` and a home ``shard``; ``n_terms`` estimates the total number of query terms. Ties go
        to the smaller ``text_no``. The result is exact unless ``reach`` limits the search to shards near the home shard.
        With ``n_bands``, text IDs are split into that many equal ranges, and each seed gets its top hits per range.
        """
        shard_fraction = 1 if reach is None else min(1, (2 * reach + 1) / self.n_shards)
        n_blocks = max(1, math.ceil(n_terms * shard_fraction / _TERMS_PER_BLOCK))
        results = []
        for first_block in range(0, n_blocks, _BLOCK_BATCH_SIZE):
            block = F.pmod(F.hash("seed_no"), n_blocks) - first_block
            batch_size = min(_BLOCK_BATCH_SIZE, n_blocks - first_block)
            batch_seeds = seeds.withColumn("block", block).filter(
                block.between(0, batch_size - 1)
            )
            with configured(seeds.sparkSession, _SHARD_BATCH_CONF):
                results.append(
                    materialize(
                        self._search_blocks(
                            batch_seeds, batch_size, depth, reach, n_bands
                        ),
                        "neighbours",
                    )
                )
        return union_all(results)

    def _search_blocks(
        self,
        seeds: DataFrame,
        n_blocks: int,
        depth: int,
        reach: int | None,
        n_bands: int,
    ) -> DataFrame:
        n_sets = self.n_shards
        shard = F.col("shard")
        home_shard = _merged_shard_id(self.span)
        if reach is None:
            # Seeds are replicated to every shard set, so use the fewest sets that spread tasks evenly across cores.
            sets_per_wave = math.ceil(
                seeds.sparkSession.sparkContext.defaultParallelism / n_blocks
            )
            n_sets = min(
                n_sets,
                sets_per_wave * math.ceil(n_sets / (sets_per_wave * _SHARDS_PER_SET)),
            )
            reach = self.n_shards
        target_sets = F.sequence(
            F.greatest(home_shard - reach, F.lit(0)),
            F.least(home_shard + reach, F.lit(n_sets - 1)),
        )
        query_rows = seeds.select(
            "seed_no", shard, "query", F.explode(target_sets).alias("set"), "block"
        )
        shard_rows = self.shards.withColumns(
            {"set": shard % n_sets, "block": F.explode(indices(F.lit(n_blocks)))}
        )
        rows = query_rows.unionByName(shard_rows, allowMissingColumns=True)
        partitioned = rows.repartitionById(
            n_sets * n_blocks, F.col("set") * n_blocks + F.col("block")
        )
        # Sort seeds first, grouped by shard, because seeds from the same shard query mostly the same terms.
        ordered = partitioned.sortWithinPartitions(F.isnull("seed_no"), "shard")
        bands = math.ceil(self.n_numbers / n_bands) * np.arange(n_bands + 1)
        task_hits = ordered.mapInArrow(
            partial(
                _search_shards, mean_length=self.mean_length, bands=bands, depth=depth
            ),
            _HITS_SCHEMA,
        )
        # Use as many groups as search tasks, so each group is about the size of one task's output.
        grouped = task_hits.groupBy(F.pmod(F.xxhash64("seed_no"), n_sets * n_blocks))
        return grouped.applyInArrow(
            lambda hits: _ranked(hits, n_bands, depth), _RANKED_SCHEMA
        )


def _merged_shard_id(merge_factor: int) -> Column:
    return int_div(F.col("shard"), merge_factor).cast("int")


def _terms(ids: pa.Array, marks: WordBoundaryFlags) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = marks.words(TokenRuns(*from_binary(ids, marks.id_type)))
    return (hashes >> bm25.TEXT_BITS + 1).view(np.int64), offsets


def _distinct_terms(
    batches: Iterator[pa.RecordBatch], marks: WordBoundaryFlags
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[chunk] for batch in batches for chunk in iter_batch_slices(batch["ids"])
    ):
        terms, offsets = _terms(texts["ids"], marks)
        occurrences = pa.table(
            {
                "text_no": np.repeat(np.asarray(texts["text_no"]), np.diff(offsets)),
                "term": terms,
            }
        )
        yield from occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _posting_list_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        yield pa.record_batch(list(_read_terms_and_sizes(row)), ["term", "size"])


def _read_terms_and_sizes(row: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["terms"].as_buffer(), np.int64), np.frombuffer(
        row["sizes"].as_buffer(), np.int32
    )


def _serialize_shard(
    shard_id: int,
    text_nos: np.ndarray,
    lengths: np.ndarray,
    shard: bm25.Shard,
    schema: pa.Schema,
) -> pa.RecordBatch:
    buffers = (
        array.tobytes()
        for array in shard._replace(counts=_downcast_counts(shard.counts))
    )
    values = shard_id, text_nos.tobytes(), lengths.astype(np.int32), *buffers
    return pa.record_batch([[value] for value in values], schema=schema)


def _deserialize_shard(
    row: pa.StructScalar,
) -> tuple[np.ndarray, np.ndarray, bm25.Shard]:
    lengths, (terms, sizes) = np.asarray(row["lengths"].values), _read_terms_and_sizes(
        row
    )
    text_nos, texts, counts = (
        row[name].as_buffer() for name in ("text_nos", "texts", "counts")
    )
    texts = np.frombuffer(texts, np.uint16)
    counts = np.frombuffer(counts, f"u{len(counts) // len(texts) if len(texts) else 1}")
    return (
        np.frombuffer(text_nos, np.int64),
        lengths,
        bm25.Shard(terms, sizes, texts, counts),
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _compact_shards(
    batches: Iterator[pa.RecordBatch], most_words: float, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Filter shards to their ``kept`` texts and merge them by ``into``. Oversized results are split into several rows."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for shard_id, group in groupby(rows, lambda row: row["into"].as_py()):
        parts, n_texts, n_words = [], 0, 0
        for row in group:
            text_nos, lengths, shard = _deserialize_shard(row)
            keep_mask = np.isin(text_nos, row["kept"].values)
            text_nos = text_nos[keep_mask]
            lengths = lengths[keep_mask]
            if parts and (
                n_texts + len(lengths) > 1 << bm25.TEXT_BITS
                or n_words + lengths.sum() > most_words
            ):
                yield _serialize_shard(shard_id, *_merge_shards(parts), schema)
                parts, n_texts, n_words = [], 0, 0
            parts.append((text_nos, lengths, shard.reduced_to(keep_mask)))
            n_texts = n_texts + len(lengths)
            n_words = n_words + lengths.sum()
        yield _serialize_shard(shard_id, *_merge_shards(parts), schema)
    release_memory()


def _merge_shards(
    parts: Sequence[tuple[np.ndarray, np.ndarray, bm25.Shard]],
) -> tuple[np.ndarray, np.ndarray, bm25.Shard]:
    if len(parts) == 1:
        return parts[0]
    text_nos_by_shard, lengths, shards = zip(*parts)
    text_nos, order = np.unique(np.concatenate(text_nos_by_shard), return_index=True)
    positions = [
        np.searchsorted(text_nos, shard_text_nos)
        for shard_text_nos in text_nos_by_shard
    ]
    return (
        text_nos,
        np.concatenate(lengths)[order],
        bm25.Shard.merged(shards, positions),
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], mean_length: float, bands: np.ndarray, depth: int
) -> Iterator[pa.RecordBatch]:
    """Find each seed's top hits per band within one partition. Seed rows must precede shard rows."""
    seeds = []
    for batch in batches:
        n_seeds = len(batch) - batch["seed_no"].null_count
        seeds.append(batch.select(["seed_no", "query"])[:n_seeds])
        if n_seeds < len(batch):
            batches = chain([batch[n_seeds:]], batches)
            break
    if not seeds:
        return
    seed_nos, queries = _parse_seed_queries(pa.concat_batches(seeds))
    seeds.clear()
    release_memory()

    top_scores, top_nos = (
        np.zeros((len(seed_nos), len(bands) - 1, depth), dtype)
        for dtype in (np.float32, np.int64)
    )
    for text_nos, lengths, shard in (
        _deserialize_shard(row) for batch in batches for row in batch.to_struct_array()
    ):
        band_offsets = np.searchsorted(text_nos, bands)
        scores, text_indices = shard.search(
            queries, lengths / mean_length, band_offsets, depth, top_scores[..., -1]
        )
        has_hits = scores[..., 0] > 0
        scores = np.hstack([top_scores[has_hits], scores[has_hits]])
        candidate_nos = np.hstack([top_nos[has_hits], text_nos[text_indices[has_hits]]])
        order = np.lexsort([candidate_nos, -scores])[:, :depth]
        top_scores[has_hits], top_nos[has_hits] = np.take_along_axis(
            scores, order, 1
        ), np.take_along_axis(candidate_nos, order, 1)
        release_memory()
    offsets = np.arange(len(seed_nos) + 1) * (len(bands) - 1) * depth
    scores, text_nos = (
        to_binary(values.ravel(), offsets) for values in (top_scores, top_nos)
    )
    yield pa.record_batch(
        {"seed_no": seed_nos, "scores": scores, "text_nos": text_nos}
    ).filter(top_scores.any(axis=(1, 2)))


def _ranked(hits: pa.Table, n_bands: int, depth: int) -> pa.Table:
    """Merge the hits from all tasks, keep the top ``depth`` per seed and band, and rank each seed's hits across bands."""
    (scores, _), (text_nos, _) = from_binary(hits["scores"], np.float32), from_binary(
        hits["text_nos"], np.int64
    )
    seed_nos, seed_indices = np.unique(np.asarray(hits["seed_no"]), return_inverse=True)
    hit_indices = np.flatnonzero(scores > 0)
    group_ids = (
        seed_indices[hit_indices // (n_bands * depth)] * n_bands
        + hit_indices // depth % n_bands
    )
    order, ranks = _rank_hits(group_ids, scores[hit_indices], text_nos[hit_indices])
    top_hits = hit_indices[order[ranks < depth]]
    seed_indices = group_ids[order[ranks < depth]] // n_bands
    order, ranks = _rank_hits(seed_indices, scores[top_hits], text_nos[top_hits])
    top_hits = top_hits[order]
    return pa.table(
        {
            "seed_no": seed_nos[seed_indices],
            "text_no": text_nos[top_hits],
            "rank": ranks,
            "bm25": scores[top_hits],
        }
    )


def _rank_hits(
    group_ids: np.ndarray, scores: np.ndarray, text_nos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort hits by group, descending score and text ID, and each sorted hit's rank in its group."""
    group_sizes = np.bincount(group_ids)
    return np.lexsort([text_nos, -scores, group_ids]), concat_ranges(
        np.zeros_like(group_sizes), group_sizes
    ).astype(np.int32)


def _parse_seed_queries(seeds: pa.RecordBatch) -> tuple[pa.Array, bm25.QueryBatch]:
    encoded = seeds["query"].flatten().dictionary_encode()
    offsets = lengths_to_offsets(pc.list_value_length(seeds["query"]))
    # Sort the terms once: every shard looks them up, and lookups are fastest in ascending order.
    sorted_terms, inverse = np.unique(
        np.asarray(encoded.dictionary), return_inverse=True
    )
    terms, idf = np.divmod(sorted_terms, 1 << bm25.TEXT_BITS)
    codes = inverse.astype(np.int32)[np.asarray(encoded.indices)]
    return seeds["seed_no"], bm25.QueryBatch(terms, idf / IDF_SCALE, codes, offsets)
