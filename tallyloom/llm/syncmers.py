"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), in pure Spark SQL.

A k-mer, here a run of k words, is an anchor if its smallest s-mer is its first or its last. Selection depends only on
the k-mer itself, so a passage has the same anchors wherever it occurs. About 2 in every k - s + 1 k-mers are anchors,
and any k - s consecutive k-mers contain one, so every shared passage of at least 2k - s - 1 words is detected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.relational import skew_safe_join, indices, let

KMER_WORDS = 5
SMER_WORDS = 1

# Thai, Lao, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3040-\u9FFF"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


def syncmer_fingerprint(
    text: Column | str, k: int = KMER_WORDS, s: int = SMER_WORDS
) -> Column:
    """Return a text's anchors as parallel arrays of word ``positions`` and 64-bit ``hashes``.

    Ties for the smallest s-mer favour the first or last position. A text too short to have an anchor, including an
    empty or null one, gets a single anchor at position 0. Hashes are case-sensitive but ignore whitespace differences.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")
    smers_per_kmer = k - s + 1

    def fingerprint_words(words: Column) -> Column:
        smers = F.transform(
            indices(F.size(words) - s + 1),
            lambda i: F.xxhash64(*_consecutive_elements(words, i, s)),
        )
        return F.coalesce(
            let(smers, select_anchors),
            _anchor_struct(F.array(F.lit(0)), F.array(F.xxhash64(words))),
        )

    def select_anchors(smers: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            first, *inner, last = _consecutive_elements(smers, start, smers_per_kmer)
            return (
                F.least(first, last) <= F.least(first, *inner) if inner else F.lit(True)
            )

        def build_anchors(starts: Column) -> Column:
            hashes = F.transform(
                starts,
                lambda start: F.xxhash64(
                    *_consecutive_elements(smers, start, smers_per_kmer)
                ),
            )
            return F.when(F.size(starts) > 0, _anchor_struct(starts, hashes))

        return let(
            F.filter(indices(F.size(smers) - smers_per_kmer + 1), is_closed_syncmer),
            build_anchors,
        )

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0),
        fingerprint_words,
    )


def fingerprint_documents(
    docs: DataFrame,
    text_column: str = "text",
    k: int = KMER_WORDS,
    s: int = SMER_WORDS,
    into: str = "fingerprint",
) -> DataFrame:
    """Add or replace the column ``into`` with each row's ``syncmer_fingerprint``.

    Null and blank texts have the same fingerprint, and long texts are not truncated. Duplicate rows and other columns
    are preserved, and empty input returns no rows. No shuffle is required.
    """
    return docs.withColumn(into, syncmer_fingerprint(text_column, k, s))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity, from 0 to 1, of two fingerprints' anchor bigrams.

    A bigram consists of an anchor, the next anchor and the distance between them. Anchors that two texts share by
    chance, in a different order or at different distances, therefore do not count.
    """

    def jaccard(a: Column, b: Column) -> Column:
        return let(
            F.size(F.array_union(a, b)),
            lambda union_size: (F.size(a) + F.size(b) - union_size) / union_size,
        )

    return let(
        let(left, _anchor_bigrams),
        lambda a: let(let(right, _anchor_bigrams), lambda b: jaccard(a, b)),
    )


def digest(fingerprint: Column) -> Column:
    """Hash a fingerprint to 32 hexadecimal digits for storage and equality checks."""
    return F.format_string(
        "%016x%016x", F.xxhash64(fingerprint), F.xxhash64(fingerprint.hashes)
    )


def find_shared_passages(
    pairs: DataFrame, fingerprints: DataFrame, k: int = KMER_WORDS
) -> DataFrame:
    """Find the passages shared by each (``left_id``, ``right_id``) pair, given each ``doc_id``'s ``fingerprint``.

    A passage is a run of overlapping anchors found in both documents at a constant offset; it has a ``left_start``, a
    ``right_start`` and a ``length`` in words. Repeated anchors are matched by occurrence number, which keeps the cost
    linear in document length. Pairs are deduplicated, and pairs with an unknown id produce no rows.
    """
    pair_keys = ["left_id", "right_id"]
    pairs = pairs.select(pair_keys).distinct()
    doc_fingerprints = fingerprints.groupBy("doc_id").agg(F.min("fingerprint"))

    def explode_anchors(side: str) -> DataFrame:
        rows = skew_safe_join(
            pairs, doc_fingerprints.toDF(f"{side}_id", "fingerprint"), [f"{side}_id"]
        )
        rows = rows.select(
            *pair_keys,
            F.inline(F.arrays_zip("fingerprint.positions", "fingerprint.hashes")),
        )
        occurrence = F.row_number().over(
            Window.partitionBy(*pair_keys, "hashes").orderBy("positions")
        )
        return rows.select(
            *pair_keys,
            "hashes",
            occurrence.alias("occurrence"),
            F.col("positions").alias(side),
        )

    matches = explode_anchors("left").join(
        explode_anchors("right").hint("merge"), [*pair_keys, "hashes", "occurrence"]
    )
    matches = matches.withColumn("offset", F.col("right") - F.col("left"))
    offset_window = Window.partitionBy(*pair_keys, "offset").orderBy("left")
    with_gap_flags = matches.withColumn(
        "has_gap", F.col("left") - F.lag("left").over(offset_window) > k
    )
    runs = with_gap_flags.withColumn(
        "run", F.count_if("has_gap").over(offset_window)
    ).groupBy(*pair_keys, "offset", "run")
    length = (F.max("left") - F.min("left") + k).alias("length")
    starts = (F.min(side).alias(f"{side}_start") for side in ("left", "right"))
    return runs.agg(*starts, length).drop("offset", "run")


def _consecutive_elements(values: Column, start: Column, length: int) -> list[Column]:
    """Return consecutive elements as separate columns. Inside a lambda, ``slice`` would copy the whole array each time."""
    return [values[start + offset] for offset in range(length)]


def _anchor_struct(positions: Column, hashes: Column) -> Column:
    return F.struct(positions.alias("positions"), hashes.alias("hashes"))


def _anchor_bigrams(fingerprint: Column) -> Column:
    def hash_bigram(anchor: Column, i: Column) -> Column:
        distance = F.get(fingerprint.positions, i + 1) - fingerprint.positions[i]
        return F.xxhash64(anchor, F.get(fingerprint.hashes, i + 1), distance)

    return F.array_distinct(F.transform(fingerprint.hashes, hash_bigram))
