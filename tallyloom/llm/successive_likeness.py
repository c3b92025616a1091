"""Syncmer fingerprint similarity between each document, the next document, and an edited copy of itself.

On a table of successive versions, this highlights large changes and measures how robust fingerprints are to edits.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.frames import with_columns_no_pushdown
from tallyloom.llm import syncmers
from tallyloom.settings import SHUFFLE_PARTITIONS


def compare_with_next(
    docs: DataFrame, edit: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return each document's original and edited fingerprint digests and its similarity to the edit and the next row.

    ``edit`` builds the edited text from the current and next texts. Documents are ordered by id and then text, so
    duplicate rows are adjacent, and the last document wraps around to the first. Null texts are treated as empty, and
    long texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = syncmers.fingerprint_documents(_partition_with_overlap(docs), into="anchors")
    segment_window = Window.partitionBy("segment").orderBy(
        "is_overlap", "doc_id", "text"
    )
    rows = rows.withColumns(
        {
            f"next_{name}": F.lead(name).over(segment_window)
            for name in ("text", "anchors")
        }
    )
    rows = with_columns_no_pushdown(
        rows.filter(~F.col("is_overlap")),
        edited=edit(F.col("text"), F.col("next_text")),
    )
    rows = with_columns_no_pushdown(
        rows, edited_anchors=syncmers.syncmer_fingerprint("edited")
    )
    anchors = F.col("anchors")
    edited_anchors = F.col("edited_anchors")
    return rows.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.digest(anchors).alias("fingerprint"),
        syncmers.digest(edited_anchors).alias("edited_fingerprint"),
        syncmers.fingerprint_similarity(anchors, edited_anchors).alias("near_edited"),
        syncmers.fingerprint_similarity(anchors, F.col("next_anchors")).alias(
            "near_next"
        ),
        F.size(anchors.hashes).alias("n_anchors"),
    )


def _partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Range-partition by id, copying each range's first document to the previous range. Texts are shuffled once."""
    target_partitions = SHUFFLE_PARTITIONS.of(docs.sparkSession)
    quantiles = [i / target_partitions for i in range(target_partitions)]
    approx_bounds = docs.agg(
        F.percentile_approx("doc_id", quantiles, 100 * target_partitions)
    ).first()[0] or [0]
    # Percentiles are computed as doubles, so they may not match existing ids.
    segment_min_ids = (
        docs.groupBy(_find_segment(approx_bounds).alias("segment"))
        .agg(F.min("doc_id").alias("first"))
        .dropna()
    )
    lower_bounds = sorted(row.first for row in segment_min_ids.collect()) or [0]

    segment = F.col("segment")
    primary = F.struct(segment, F.lit(False).alias("is_overlap"))
    overlap = F.struct(
        F.pmod(segment - 1, F.lit(len(lower_bounds))).alias("segment"),
        F.lit(True).alias("is_overlap"),
    )
    assignments = F.when(
        F.col("doc_id") == F.lit(lower_bounds)[segment], F.array(primary, overlap)
    ).otherwise(F.array(primary))
    segmented = docs.withColumn("segment", _find_segment(lower_bounds)).select(
        "doc_id", "text", F.inline(assignments)
    )
    return segmented.repartitionById(len(lower_bounds), "segment")


def _find_segment(firsts: list[int]) -> Column:
    """Binary search for the index of the last lower bound in ``firsts`` that is at most ``doc_id``, or 0 if none is."""

    def step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(F.lit(firsts), index + stride) <= F.col("doc_id"), index + stride
        ).otherwise(index)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(len(firsts).bit_length()))]),
        F.lit(0),
        step,
    )
