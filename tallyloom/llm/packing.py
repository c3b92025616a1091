"""Pack documents into training sequences so that related documents share a context window.

Documents are tokenised once. A long document first fills full windows on its own, leaving each document with a tail of
remaining tokens. One seed is chosen for each window that the tails need, preferring the shortest documents because they
leave the most room. Each seed queries a sharded BM25 index of the deduplicated texts with all of its words, and its
top unused neighbours fill its window. A document that overflows is split and its remainder returns to the candidate
pool, so total padding is less than one window. No per-document data is collected to the driver.

Searching every shard is exact, but the cost grows with the number of windows times the number of texts. For a corpus
larger than a few gigabytes, set ``reach`` to make the cost linear in the corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.frames import create_small_df, union_all
from tallyloom.functions.numeric import int_div
from tallyloom.llm import bm25
from tallyloom.llm.neighbour_index import NeighbourIndex
from tallyloom.llm.relational import (
    skew_safe_join,
    indices,
    materialize,
    materialize_with_aggregate,
)
from tallyloom.llm.text_batches import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    iter_batch_slices,
    to_binary,
)
from tallyloom.llm.tokenization import JsonTokenizer, TokenRuns, WordBoundaryFlags
from tallyloom.llm.window_filling import fill_windows
from tallyloom.operators.ordering import position, scan_in_order, sum_before
from tallyloom.operators.skew import Measured, lookup_join

_TOKEN_SCHEMA = "doc_id bigint, doc_tokens bigint, digest binary, topic int, ids binary"
_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    bm25 float, ids binary"""

# Larger batches contain a higher share of repeated words, which are almost free to tokenise.
_TEXT_BATCH_BYTES = 32 << 20


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences of ``window`` tokens, with ``end_id`` appended to each document.

    In each of up to ``rounds`` searches, every unfilled window claims ``depth`` of its seed's unused neighbours.
    Leftover documents then fill the remaining space in index order. Seeds query all shards, or only those within
    ``reach`` of their home shard. A shard holds about ``shard_tokens`` tokens, which bounds per-task memory.
    """

    window: int = 4_096
    end_id: int = 2
    rounds: int = 5
    depth: int = 16
    reach: int | None = None
    shard_tokens: int = 1 << 23

    def __post_init__(self):
        if (
            min(self.window, self.rounds, self.depth, self.shard_tokens) < 1
            or (self.reach or 0) < 0
        ):
            raise ValueError(
                "window, rounds, depth and shard_tokens must be positive, and reach must not be negative"
            )


def pack_documents(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    vocabulary: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Each token belongs to exactly one piece.

    A piece has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its ``sequence_id``
    and ``offset`` in that sequence, its ``bm25`` score if the window's seed retrieved it, and its token ``ids`` as
    little-endian 32-bit integers. Sequence IDs start at 0. ``vocabulary`` is the path to a ``tokenizers`` library file.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Duplicate rows are all
    packed, but a window never retrieves a text it already contains. Score ties go to the shorter text. Document IDs may
    be null, and other columns are ignored. The result does not depend on row order or partitioning. Empty input yields
    no pieces.
    """
    tokenizer = JsonTokenizer.read(vocabulary)
    window = settings.window
    if not 0 <= settings.end_id < tokenizer.n_ids:
        raise ValueError("end_id must be an id of the vocabulary")
    marks = tokenizer.word_marks(settings.end_id)
    tokenize = partial(
        _tokenize_batches, tokenizer=tokenizer, marks=marks, end_id=settings.end_id
    )
    tokens = docs.select(F.col(id_column).cast("bigint"), text_column).mapInArrow(
        tokenize, _TOKEN_SCHEMA
    )
    tokens = materialize(
        tokens.withColumn("row_no", F.monotonically_increasing_id()), "tokens"
    )

    numbered_docs, n_docs = materialize_with_aggregate(
        _with_doc_numbers(tokens.drop("ids"), window), "documents", F.count("*")
    )
    if not n_docs:
        return create_small_df(docs.sparkSession, [], _PIECE_SCHEMA)
    texts = _with_seed_counts(_deduplicate_texts(numbered_docs, settings), window)
    texts, (n_seeds, last_shard) = materialize_with_aggregate(
        texts, "texts", F.struct(F.sum("n_seeds"), F.max("shard"))
    )
    seeds = _select_seeds(numbered_docs, texts)
    index = NeighbourIndex.of(
        _join_token_ids(texts, tokens), last_shard + 1, n_docs, marks
    )
    fill_pieces = _fill_pieces(tokens, texts, seeds, index, settings)
    pieces = _initial_pieces(numbered_docs, seeds, n_seeds, window).unionByName(
        fill_pieces
    )

    pieces_by_doc = pieces.groupBy("doc_no").agg(
        F.collect_list(F.struct(*pieces.columns[1:])).alias("places")
    )
    pieces_by_row = pieces_by_doc.join(
        numbered_docs.select("doc_no", "row_no").hint("merge"), "doc_no"
    )
    docs_with_pieces = lookup_join(
        tokens, Measured.of(pieces_by_row), ["row_no"]
    ).select("doc_id", "doc_tokens", "ids", "places")
    return docs_with_pieces.mapInArrow(
        partial(_slice_pieces, kind=marks.id_type), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = PackingSettings.window, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` padded to ``window``, ``n_tokens`` and piece ``offsets``.

    A null or empty text appears as its end token, and a long text as multiple pieces. Empty input yields no sequences.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: JsonTokenizer,
    marks: WordBoundaryFlags,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    text_batches = (
        batch[chunk].columns
        for batch in batches
        for chunk in iter_batch_slices(batch.column(1), _TEXT_BATCH_BYTES)
    )
    for doc_ids, encoded in (
        (keys[chunk], runs)
        for keys, texts in text_batches
        for chunk, runs in tokenizer.encode(texts)
    ):
        lengths = np.diff(encoded.bounds) + 1
        runs = TokenRuns(
            np.insert(encoded.ids, encoded.bounds[1:], end_id),
            lengths_to_offsets(lengths),
        )
        ids = to_binary(*runs)
        columns = {
            "doc_id": doc_ids,
            "doc_tokens": lengths,
            "digest": [
                xxhash.xxh3_128_digest(token_ids.as_buffer()) for token_ids in ids
            ],
            "topic": marks.commonest(runs),
            "ids": ids,
        }
        yield pa.record_batch(columns)


def _with_doc_numbers(docs: DataFrame, window: int) -> DataFrame:
    """Add a ``doc_no`` that is consecutive across duplicates, and the number of full windows in all preceding rows."""
    scans = {
        "doc_no": position(),
        "whole_before": sum_before(int_div(F.col("doc_tokens"), window)),
    }
    return scan_in_order(
        docs, [], ["doc_tokens", "digest", "doc_id", "row_no"], scans
    ).drop("doc_id")


def _deduplicate_texts(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """Return distinct texts with their ``tail`` length, ``copies`` count, ``shard`` and first ``doc_no`` as ``text_no``."""
    aggregates = (
        F.min("doc_no").alias("text_no"),
        F.min("row_no").alias("row_no"),
        F.count("*").alias("copies"),
    )
    tail = (F.col("doc_tokens") % settings.window).alias("tail")
    texts = materialize(
        docs.groupBy("digest", "topic", "doc_tokens", tail).agg(*aggregates),
        "distinct-texts",
    )
    # Give very short texts a minimum weight so that a shard also stays within its limit on the number of texts.
    weight = F.greatest(
        "doc_tokens", F.lit(-(-settings.shard_tokens >> bm25.TEXT_BITS))
    )
    scans = {
        "shard": sum_before(weight),
        "tails_before": sum_before(F.col("tail") * F.col("copies")),
    }
    with_prefix_sums = scan_in_order(texts, [], ["topic", "digest"], scans)
    return with_prefix_sums.withColumn(
        "shard", int_div(F.col("shard"), settings.shard_tokens).cast("int")
    )


def _with_seed_counts(texts: DataFrame, window: int) -> DataFrame:
    """Add ``n_seeds``, the number of a text's copies used as seeds, and ``first_window``, the first window they seed.

    Each topic in a shard supplies the seeds for its own tails, so that no language is left without windows.
    """
    topic_spec = Window.partitionBy("shard", "topic")
    tail = F.col("tail")
    start = F.min("tails_before").over(topic_spec)
    start_window, end_window = (
        int_div(pos + window - 1, window)
        for pos in (start, start + F.sum(tail * F.col("copies")).over(topic_spec))
    )
    priority_spec = topic_spec.orderBy(tail == 0, F.col("topic") < 0, "text_no")
    first_window = start_window + F.sum("copies").over(priority_spec) - F.col("copies")
    n_seeds = F.greatest(F.least(end_window - first_window, "copies"), F.lit(0))
    return texts.withColumns({"first_window": first_window, "n_seeds": n_seeds})


def _select_seeds(docs: DataFrame, texts: DataFrame) -> DataFrame:
    copy_index = F.col("doc_no") - F.col("text_no")
    copies = skew_safe_join(
        docs.select("doc_no", "digest"), texts.filter("n_seeds > 0"), ["digest"]
    )
    return copies.filter(copy_index < F.col("n_seeds")).withColumn(
        "sequence_id", F.col("first_window") + copy_index
    )


def _initial_pieces(
    docs: DataFrame, seeds: DataFrame, n_seeds: int, window: int
) -> DataFrame:
    """Return the pieces for seed tails and full windows. A piece starts ``to_end`` tokens before its document's end."""
    to_end = F.col("doc_tokens") - F.col("no") * window
    sequence_id = n_seeds + F.col("whole_before") + F.col("no")
    full_windows = docs.withColumn(
        "no", F.explode(indices(int_div(F.col("doc_tokens"), window)))
    )
    full_windows = full_windows.select("doc_no", to_end, F.lit(window), sequence_id)
    seed_tails = seeds.select(
        "doc_no",
        F.col("tail").alias("to_end"),
        F.col("tail").alias("length"),
        "sequence_id",
    )
    return seed_tails.union(full_windows).withColumns(
        {"offset": F.lit(0), "bm25": F.lit(None)}
    )


def _fill_pieces(
    tokens: DataFrame,
    texts: DataFrame,
    seeds: DataFrame,
    index: NeighbourIndex,
    settings: PackingSettings,
) -> DataFrame:
    """Return the tails of all non-seed documents, split into pieces that fit the seeds' windows."""
    windows = seeds.selectExpr(
        "sequence_id",
        "tail AS filled",
        "array(text_no) AS held",
        "text_no AS seed_no",
        "shard",
    )
    seed_texts = texts.filter("n_seeds > 0")
    queries = index.queries(_join_token_ids(seed_texts, tokens)).join(
        seed_texts.hint("merge"), "text_no"
    )
    queries = queries.selectExpr("text_no AS seed_no", "shard", "query")
    remaining = (F.col("copies") - F.col("n_seeds")) * F.col("tail")
    candidates = texts.filter(remaining > 0).select(
        "text_no", "shard", "tail", remaining.alias("left")
    )
    placements = fill_windows(
        windows,
        queries,
        candidates,
        index,
        settings.window,
        settings.rounds,
        settings.depth,
        settings.reach,
    )
    return _placements_to_pieces(
        skew_safe_join(
            union_all(placements), texts.select("text_no", "copies"), ["text_no"]
        )
    )


def _join_token_ids(texts: DataFrame, tokens: DataFrame) -> DataFrame:
    return lookup_join(
        tokens, Measured.of(texts.select("row_no", "text_no", "shard")), ["row_no"]
    )


def _placements_to_pieces(placements: DataFrame) -> DataFrame:
    """Split placements into pieces. A placement counts back from the end of a text's last copy and may span copies."""
    remaining = F.col("left")
    tail = F.col("tail")
    later_copies = F.col("later_copies")
    remaining_after = remaining - F.col("length")
    high = F.least(remaining, (later_copies + 1) * tail)
    low = F.greatest(remaining_after, later_copies * tail)
    return placements.withColumn(
        "later_copies",
        F.explode(
            F.sequence(int_div(remaining_after, tail), int_div(remaining - 1, tail))
        ),
    ).select(
        (F.col("text_no") + F.col("copies") - 1 - later_copies).alias("doc_no"),
        (high - later_copies * tail).alias("to_end"),
        (high - low).alias("length"),
        "sequence_id",
        (F.col("offset") + remaining - high).alias("offset"),
        "bm25",
    )


def _slice_pieces(
    batches: Iterator[pa.RecordBatch], kind: np.dtype
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_batch_slices(batch["ids"])
    ):
        (ids, offsets), spans = from_binary(docs["ids"], kind), docs["places"].flatten()
        doc_indices = np.repeat(
            np.arange(len(docs)), pc.list_value_length(docs["places"])
        )
        starts = np.diff(offsets)[doc_indices] - spans.field("to_end")
        lengths = np.asarray(spans.field("length"))
        pieces = {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": docs["doc_tokens"].take(doc_indices),
            **{name: spans.field(name) for name in ("sequence_id", "offset", "bm25")},
            "ids": to_binary(
                ids.take(concat_ranges(offsets[doc_indices] + starts, lengths)).astype(
                    "<u4"
                ),
                lengths_to_offsets(lengths),
            ),
        }
        yield pa.record_batch(pieces)
