"""One shard of a BM25 inverted index over hashed terms. Term statistics are computed over the whole corpus."""

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from tallyloom.llm.text_batches import lengths_to_offsets, concat_ranges, segment_sums

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1 = 1.2
B = 0.75

# Weights are fixed-point integers at this scale, so sums are exact regardless of how documents are sharded.
SCORE_SCALE = 256

# Low bits that hold the shard-local document index when it is packed with a term into one 64-bit integer.
TEXT_BITS = 16

# Terms in more than this fraction of a shard's documents get a dense row, which sums faster than a posting list.
_DENSE_TERM_FRACTION = 1 / 32

# Dense rows used by more than this fraction of the queries are scored by matrix multiplication, which is faster still.
_COMMON_TERM_FRACTION = 1 / 8

# Maximum element counts of the dense matrix, the common-term matrix and a score matrix.
_MAX_DENSE_CELLS = 1 << 24
_MAX_COMMON_CELLS = 1 << 21
_MAX_SCORE_CELLS = 1 << 21

# Number of consecutive queries that share one common-term matrix.
_QUERIES_PER_MATRIX = 1_024

# Posting lists are read in fixed-size strips, since locating a posting costs more than accumulating it.
_STRIP_SIZE = 8
_STRIP_BATCH_SIZE = 1 << 11


class QueryBatch(NamedTuple):
    """Dictionary-encoded queries with per-term ``idf``. Query ``i`` is ``terms[codes[bounds[i]:bounds[i + 1]]]``."""

    terms: np.ndarray
    idf: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


class Shard(NamedTuple):
    """Sorted ``terms``, the ``sizes`` of their posting lists, and the concatenated postings.

    Each posting has a document index in ``texts`` and a term frequency in ``counts``.
    """

    terms: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, occurrences: np.ndarray) -> "Shard":
        """Build a shard from term occurrences, each packed as ``term << TEXT_BITS | document_index``."""
        occurrences.sort()
        postings, counts = _runs(occurrences)
        return cls(*_runs(postings >> TEXT_BITS), postings.astype(np.uint16), counts)

    @classmethod
    def merged(
        cls, shards: Sequence["Shard"], id_maps: Sequence[np.ndarray]
    ) -> "Shard":
        """Merge the postings of several shards, remapping each shard's document indices through ``id_maps``."""
        all_terms, all_sizes, _, counts = map(np.concatenate, zip(*shards))
        doc_ids = np.concatenate(
            [
                ids.astype(np.uint16).take(shard.texts)
                for shard, ids in zip(shards, id_maps)
            ]
        )
        order = np.argsort(all_terms, kind="stable")
        (terms, n_lists), sizes = _runs(all_terms[order]), all_sizes[order]
        postings = concat_ranges(lengths_to_offsets(all_sizes)[order], sizes)
        merged_sizes = segment_sums(sizes, lengths_to_offsets(n_lists))
        return cls(
            terms,
            merged_sizes.astype(np.int32),
            doc_ids.take(postings),
            counts.take(postings),
        )

    def reduced_to(self, keep_mask: np.ndarray) -> "Shard":
        """Filter the shard to the documents in ``keep_mask`` and renumber them consecutively."""
        kept_idx = np.flatnonzero(keep_mask.take(self.texts))
        sizes = np.diff(
            np.searchsorted(kept_idx, lengths_to_offsets(self.sizes))
        ).astype(np.int32)
        id_map = (np.cumsum(keep_mask) - 1).astype(np.uint16)
        return Shard(
            self.terms[sizes > 0],
            sizes[sizes > 0],
            id_map.take(self.texts[kept_idx]),
            self.counts[kept_idx],
        )

    def search(
        self,
        queries: QueryBatch,
        relative_lengths: np.ndarray,
        band_bounds: np.ndarray,
        depth: int,
        min_scores: np.ndarray | float = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranked top ``depth`` scores and their documents per query and band of consecutive documents.

        Ties go to the earlier document, and a score of 0 marks an empty slot. ``relative_lengths`` are the document
        lengths divided by the corpus mean. Scores below the ``min_scores`` of their query and band are dropped, so a
        query whose score upper bound is below all of its minimums is pruned at almost no cost.
        """
        shape = len(queries.bounds) - 1, len(band_bounds) - 1, depth
        top_scores = np.zeros(shape, np.float32)
        top_docs = np.zeros(shape, np.uint16)
        if not len(self.terms):
            return top_scores, top_docs
        term_ids = np.searchsorted(self.terms, queries.terms).clip(
            max=len(self.terms) - 1
        )
        in_shard = self.terms.take(term_ids) == queries.terms
        idf = np.zeros(len(self.terms), np.float32)
        idf[term_ids[in_shard]] = queries.idf[in_shard]
        postings = _Lists.of(
            self, self._weights(idf, relative_lengths), len(relative_lengths)
        )
        max_weights = postings.peaks.take(term_ids) * in_shard
        bands = np.flatnonzero(np.diff(band_bounds))
        min_scores = (
            np.broadcast_to(min_scores * SCORE_SCALE, shape[:2])
            .astype(np.float32)
            .clip(1)
        )
        for offset in range(0, len(top_scores), _QUERIES_PER_MATRIX):
            bounds = queries.bounds[offset : offset + _QUERIES_PER_MATRIX + 1]
            codes = queries.codes[bounds[0] : bounds[-1]]
            sizes = np.diff(bounds)
            upper_bounds = max_weights.take(codes)
            cutoffs = min_scores[offset : offset + len(sizes), bands].min(axis=1)
            is_active = segment_sums(upper_bounds, bounds - bounds[0]) >= cutoffs
            if not is_active.any():
                continue
            active_ids = offset + np.flatnonzero(is_active)
            term_mask = np.repeat(is_active, sizes) & (upper_bounds > 0)
            query_ids = np.repeat(np.cumsum(is_active) - 1, sizes)[term_mask]
            for batch_start, scores in postings.scores(
                query_ids, term_ids.take(codes[term_mask])
            ):
                batch_ids = active_ids[batch_start : batch_start + len(scores)]
                for band in bands:
                    start, end = band_bounds[band : band + 2]
                    rows, ranks, columns = _top_k_per_row(
                        scores[:, start:end], depth, min_scores[batch_ids, band]
                    )
                    top_scores[batch_ids[rows], band, ranks] = (
                        scores[rows, start + columns] / SCORE_SCALE
                    )
                    top_docs[batch_ids[rows], band, ranks] = start + columns
        return top_scores, top_docs

    def _weights(self, idf: np.ndarray, relative_lengths: np.ndarray) -> np.ndarray:
        tf = self.counts.astype(np.float32)
        length_norm = (K1 * (1 - B + B * relative_lengths)).astype(np.float32)
        upper_bounds = np.repeat(idf * np.float32(SCORE_SCALE * (K1 + 1)), self.sizes)
        return np.ceil(upper_bounds * tf / (tf + length_norm.take(self.texts))).astype(
            np.uint16
        )


class _Lists(NamedTuple):
    """Weighted posting lists, stored as zero-padded strips for rare terms and as dense rows for frequent terms.

    ``texts`` and ``weights`` hold the strips, and ``bounds`` the strip offsets of each term. ``peaks`` holds each
    term's maximum weight, and ``row_of`` its row in ``dense``, or -1 if it has none. Terms with a dense row or zero
    weight have no strips.
    """

    bounds: np.ndarray
    texts: np.ndarray
    weights: np.ndarray
    peaks: np.ndarray
    row_of: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, shard: Shard, weights: np.ndarray, n_docs: int) -> "_Lists":
        bounds = lengths_to_offsets(shard.sizes)
        max_weights = np.maximum.reduceat(weights, bounds[:-1])
        dense_terms = np.flatnonzero(
            (shard.sizes > n_docs * _DENSE_TERM_FRACTION) & (max_weights > 0)
        )
        dense_terms = dense_terms[
            np.argsort(-shard.sizes[dense_terms])[: _MAX_DENSE_CELLS // n_docs]
        ]
        term_to_row = np.full(len(max_weights), -1)
        dense = np.zeros((len(dense_terms), n_docs), np.uint16)
        term_to_row[dense_terms] = np.arange(len(dense_terms))
        for row, start, end in zip(dense, bounds[dense_terms], bounds[dense_terms + 1]):
            row[shard.texts[start:end]] = weights[start:end]
        is_sparse = (term_to_row < 0) & (max_weights > 0)
        sizes = shard.sizes * is_sparse
        posting_mask = np.repeat(is_sparse, shard.sizes)
        strip_bounds = lengths_to_offsets(-(-sizes // _STRIP_SIZE))
        indices = concat_ranges(strip_bounds[:-1] * _STRIP_SIZE, sizes)
        strips = np.zeros((2, strip_bounds[-1], _STRIP_SIZE), np.uint16)
        strips[0].put(indices, shard.texts[posting_mask])
        strips[1].put(indices, weights[posting_mask])
        return cls(strip_bounds, *strips, max_weights, term_to_row, dense)

    def scores(
        self, query_ids: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the first query id and a query-by-document score matrix for each batch of ``query_ids`` 0, 1, ..."""
        n_docs = self.dense.shape[1]
        dense_rows = self.row_of.take(terms)
        usage = np.bincount(dense_rows[dense_rows >= 0]) / (query_ids[-1] + 1)
        common = np.argsort(-usage)[
            : min(
                np.count_nonzero(usage > _COMMON_TERM_FRACTION),
                _MAX_COMMON_CELLS // n_docs,
            )
        ]
        row_to_column = np.full(len(self.dense) + 1, len(common))
        matrix = self.dense[common].astype(np.float32)
        row_to_column[common] = np.arange(len(common))

        for batch in _equal_value_slices(
            query_ids // max(1, _MAX_SCORE_CELLS // max(matrix.shape))
        ):
            rows = query_ids[batch] - query_ids[batch.start]
            batch_terms = terms[batch]
            columns = row_to_column[dense_rows[batch]]
            has_term = np.zeros((rows[-1] + 1, len(common) + 1), np.float32)
            has_term[rows, columns] = 1
            scores = has_term[:, :-1] @ matrix
            is_rare = dense_rows[batch] < 0
            is_frequent = (columns == len(common)) & ~is_rare
            self._add_rows(scores, rows[is_frequent], batch_terms[is_frequent])
            self._add_lists(scores, rows[is_rare], batch_terms[is_rare])
            yield query_ids[batch.start], scores

    def _add_rows(
        self, scores: np.ndarray, rows: np.ndarray, terms: np.ndarray
    ) -> None:
        """Add each query's dense rows to ``scores``, summing in uint16 over chunks too small to overflow."""
        max_weights = self.peaks.take(terms)
        dense_rows = self.row_of.take(terms)
        prefix_sums = lengths_to_offsets(max_weights)[:-1]
        headroom = (1 << 16) - int(max_weights.max(initial=0))
        chunk_ids = (prefix_sums - prefix_sums[np.searchsorted(rows, rows)]) // headroom
        for chunk in _equal_value_slices(rows << 32 | chunk_ids):
            query_scores = scores[rows[chunk.start]]
            query_scores += np.add.reduce(
                self.dense.take(dense_rows[chunk], 0), 0, np.uint16
            ).astype(np.float32)

    def _add_lists(
        self, scores: np.ndarray, rows: np.ndarray, terms: np.ndarray
    ) -> None:
        starts = self.bounds[terms]
        sizes = self.bounds[terms + 1] - self.bounds[terms]
        offsets = lengths_to_offsets(sizes)
        row_starts = rows * scores.shape[1]
        shifts = starts - offsets[:-1]
        n_postings = sizes * _STRIP_SIZE
        for batch in _equal_value_slices(offsets[1:] // _STRIP_BATCH_SIZE):
            strips = shifts[batch].repeat(sizes[batch]) + np.arange(
                offsets[batch.start], offsets[batch.stop]
            )
            flat_idx = row_starts[batch].repeat(n_postings[batch])
            flat_idx += self.texts.take(strips, 0).ravel()
            np.add.at(
                scores.ravel(),
                flat_idx,
                self.weights.take(strips, 0).ravel().astype(np.float32),
            )


def _equal_value_slices(sorted_values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of equal values."""
    return starmap(
        slice, pairwise(lengths_to_offsets(_runs(sorted_values)[1]).tolist())
    )


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode a sorted array into its distinct values and their counts."""
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first[:-1]], np.diff(np.flatnonzero(is_first)).astype(
        np.int32
    )


def _top_k_per_row(
    scores: np.ndarray, depth: int, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, rank and column of each row's top ``depth`` scores that meet its minimum score.

    If ``depth`` column groups each reach some score, no lower score can be in the top k, so few values need sorting.
    """
    n_rows, n_columns = scores.shape
    if depth == 1:
        rows = np.flatnonzero(scores.max(axis=1) >= min_scores)
        return rows, np.zeros_like(rows), scores[rows].argmax(axis=1)
    n_groups = min(16 * depth, n_columns)
    cutoff = min_scores[:, None]
    if n_groups >= depth:
        group_max = (
            scores[:, : n_columns - n_columns % n_groups]
            .reshape(n_rows, -1, n_groups)
            .max(axis=1)
        )
        cutoff = np.maximum(np.partition(group_max, -depth)[:, [-depth]], cutoff)
    rows, columns = np.divmod(np.flatnonzero(scores >= cutoff), n_columns)
    order = np.lexsort([-scores[rows, columns], rows])
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[ranks < depth], ranks[ranks < depth], columns[order[ranks < depth]]
