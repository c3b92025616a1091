"""Exact substring deduplication across documents, using a compacted De Bruijn graph.

Each repeated window of words is an edge from its prefix node to its suffix node, so a repeated span of a document is a
walk. A node is a junction if walks fork, merge, begin or end there. Joining walks to junctions splits them into the
graph's maximal nonbranching paths (as in Minkin, Pham and Medvedev, Bioinformatics 2017), and every occurrence of a
window belongs to the same path. After that step a passage is a single row, regardless of its length.

Nodes are hashes. A collision only adds a junction, and a path counts as repeated only after the words at its source
coordinates have been read and verified equal, so the result is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.frames import with_columns_no_pushdown
from tallyloom.llm.relational import (
    WORD_PATTERN,
    skew_safe_join,
    indices,
    let,
    quoted_col,
    materialize,
    split_words,
)
from tallyloom.llm.repeat_sieve import find_candidate_repeat_spans
from tallyloom.operators.skew import Measured, lookup_join
from tallyloom.settings import SHUFFLE_PARTITIONS

WINDOW_WORDS = 13

_WORD_WITH_WHITESPACE = rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}[\x20\x09-\x0D]*"


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return spans covering every run of ``window`` words that also occurs in a document with a smaller id.

    Each span has a ``doc_id``, a ``text_hash`` that distinguishes rows with the same id, ``start`` and exclusive
    ``end`` word offsets, and the ``source_doc_id`` and ``source_start`` of its first occurrence. Spans may overlap, and
    the spans of duplicate rows are returned once.
    """
    if window < 2:
        raise ValueError("a window must have at least two words")
    rows = (
        docs.select(quoted_col(id_column).cast("bigint"), quoted_col(text_column))
        .toDF("doc_id", "text")
        .dropna()
    )
    excerpts = materialize(_extract_candidate_spans(rows, window), "excerpts")

    # Deduplicate excerpts so that a passage shared by many documents becomes a single walk.
    walks = excerpts.groupBy("walk", "excerpt").agg(
        F.min(F.struct("doc_id", "start")).alias("origin")
    )
    walks = materialize(
        walks.repartition(SHUFFLE_PARTITIONS.of(docs.sparkSession), "walk"), "walks"
    )
    paths = materialize(
        _find_nonbranching_paths(
            with_columns_no_pushdown(walks, words=F.split("excerpt", " ")), window
        ),
        "paths",
    )

    first_occurrences = paths.groupBy("digest").agg(F.min("origin").alias("source"))
    path_list = F.collect_list(F.struct("offset", "length", "source")).alias("route")
    paths_by_walk = (
        skew_safe_join(paths, first_occurrences, ["digest"])
        .groupBy("walk")
        .agg(path_list)
    )
    spans = skew_safe_join(
        excerpts.drop("excerpt").distinct(), paths_by_walk, ["walk"]
    ).select("*", F.inline("route"))
    return spans.filter(F.col("source.doc_id") < F.col("doc_id")).select(
        "doc_id",
        "text_hash",
        (F.col("start") + F.col("offset")).alias("start"),
        (F.col("start") + F.col("offset") + F.col("length")).alias("end"),
        F.col("source.doc_id").alias("source_doc_id"),
        F.col("source.start").alias("source_start"),
    )


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the words matched by ``find_repeated_spans``, and add or replace ``n_removed`` with their count.

    Words are delimited by ASCII whitespace and compared verbatim. Each word is removed with its trailing whitespace,
    and the rest of the text is unchanged. Windows are matched against the original input, not the text after removal.

    All rows and other columns are preserved. Null and empty texts are unchanged, and long texts are not truncated.
    Rows with the same id, including duplicates, are not deduplicated against each other. Rows with a null id are
    unchanged and cause no removals elsewhere. Empty input returns no rows.
    """
    join_keys = ["doc_id", "text_hash"]
    spans = find_repeated_spans(docs, window, id_column, text_column)
    spans = materialize(
        spans.groupBy(join_keys).agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        ),
        "spans",
    )
    temp_aliases = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    rows = docs.select(
        "*", quoted_col(id_column).cast("bigint"), F.xxhash64(quoted_col(text_column))
    )
    rows = skew_safe_join(
        rows.toDF(*temp_aliases.values(), *join_keys), spans, join_keys, "left"
    )
    covered_positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span.start, span.end - 1))
    )
    rows = with_columns_no_pushdown(rows, removed=F.array_distinct(covered_positions))

    def join_remaining_words(words: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(indices(F.size(words)), "removed"), lambda i: words[i]
            ),
            "",
        )

    text_alias = temp_aliases[text_column]
    cleaned_text = F.when(F.col("removed").isNull(), F.col(text_alias)).otherwise(
        let(split_words(text_alias, _WORD_WITH_WHITESPACE), join_remaining_words)
    )
    updated_columns = {
        text_column: cleaned_text,
        "n_removed": F.zeroifnull(F.array_size("removed")).cast("bigint"),
    }
    columns = {
        name: F.col(alias) for name, alias in temp_aliases.items()
    } | updated_columns
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def _extract_candidate_spans(rows: DataFrame, window: int) -> DataFrame:
    """Extract each candidate span's words as a space-joined ``excerpt``, with its digest as the ``walk`` key."""
    candidates = find_candidate_repeat_spans(rows, window).groupBy("doc_id")
    candidates = materialize(
        candidates.agg(F.collect_set(F.struct("start", "end")).alias("stretches")),
        "stretches",
    )
    tokenized = with_columns_no_pushdown(
        skew_safe_join(rows, candidates, ["doc_id"]),
        words=split_words("text"),
        text_hash=F.xxhash64("text"),
    )
    exploded = tokenized.select("doc_id", "text_hash", "words", F.inline("stretches"))
    excerpt = _join_words(F.col("start"), F.col("end") - F.col("start")).alias(
        "excerpt"
    )
    # Rows with the same id receive each other's candidate spans, which may extend past the end of their own text.
    excerpts = exploded.filter(F.col("end") <= F.size("words")).select(
        "doc_id", "text_hash", "start", excerpt
    )
    return excerpts.withColumn("walk", _sha256("excerpt"))


def _find_nonbranching_paths(walks: DataFrame, window: int) -> DataFrame:
    """Split each walk at its junctions into paths with an ``offset``, ``length``, ``origin`` and content ``digest``."""
    hashes = F.col("hashes")
    offset = F.col("offset")
    node_words = window - 1
    hashed = with_columns_no_pushdown(
        walks, hashes=F.transform("words", lambda word: F.xxhash64(word))
    )
    node_occurrences = hashed.withColumn(
        "offset", F.explode(indices(F.size(hashes) - node_words + 1))
    ).select(
        "walk",
        "offset",
        _node(F.slice(hashes, offset + 1, node_words)).alias("node"),
        F.get(hashes, offset - 1).alias("edge_in"),
        F.get(hashes, offset + node_words).alias("edge_out"),
    )
    junction_conditions = [
        F.bool_or(F.isnull(edge)) | (F.min(edge) != F.max(edge))
        for edge in ("edge_in", "edge_out")
    ]
    junctions = (
        node_occurrences.groupBy("node")
        .agg((junction_conditions[0] | junction_conditions[1]).alias("is_junction"))
        .filter("is_junction")
    )
    junction_occurrences = lookup_join(
        node_occurrences.select("walk", "offset", "node"),
        Measured.of(junctions.select("node")),
        ["node"],
    )
    split_points = junction_occurrences.groupBy("walk").agg(
        F.sort_array(F.collect_list("offset")).alias("cuts")
    )

    def build_path(start: Column, i: Column) -> Column:
        return F.struct(
            start.alias("offset"),
            (F.col("cuts")[i + 1] - start + node_words).alias("length"),
        )

    path_ranges = F.transform(F.slice("cuts", 1, F.size("cuts") - 1), build_path)
    paths = walks.join(split_points.hint("merge"), "walk").select(
        "walk", "words", "origin", F.inline(path_ranges)
    )
    origin = (
        F.col("origin")
        .withField("start", F.col("origin.start") + offset)
        .alias("origin")
    )
    return paths.select(
        "walk",
        "offset",
        "length",
        origin,
        _sha256(_join_words(offset, F.col("length"))).alias("digest"),
    )


def _node(word_hashes: Column) -> Column:
    return F.xxhash64(word_hashes)


def _join_words(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def _sha256(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))
