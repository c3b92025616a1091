"""Character frequencies of a corpus, and Huffman coding based on them.

Counting, sizing, encoding and decoding run on the executors. Only the alphabet is collected and broadcast,
and Unicode limits that to 1,114,112 entries regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.frames import create_small_df
from tallyloom.kernels import prefix_code
from tallyloom.kernels.arrays import iter_code_points, slice_by_bytes
from tallyloom.operators.ordering import number_report_rows

CODE_SCHEMA = "symbol string, n bigint, code_bits string, code_len int"

# Decoding uses about a hundred times the encoded size in memory.
_CODED_BATCH_BYTES = 1 << 19


def count_symbols(documents: DataFrame, text_column: str) -> DataFrame:
    """Return each code point in the corpus as ``symbol``, with its occurrence count ``n``.

    Counts are pre-aggregated per partition in arrays, which avoids exploding texts to one row per character.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(prefix_code.NUM_CODE_POINTS, np.int64)
        for batch in batches:
            for code_points, _ in iter_code_points(batch.column(0)):
                np.add.at(totals, code_points, 1)
        seen = np.flatnonzero(totals)
        yield pa.record_batch(
            {"symbol": pa.array(map(chr, seen), pa.string()), "n": totals[seen]}
        )

    partial_counts = documents.select(text_column).mapInArrow(
        count_partition, "symbol string, n bigint"
    )
    return partial_counts.groupBy("symbol").agg(F.sum("n").alias("n"))


def rank_symbols(documents: DataFrame, text_column: str) -> DataFrame:
    """Return the output of ``count_symbols`` with a ``rank_no`` in ascending order of frequency."""
    return number_report_rows(
        count_symbols(documents, text_column), ["n", "symbol"], "rank_no"
    )


@dataclass(frozen=True)
class HuffmanCode:
    """The optimal prefix code for a corpus."""

    spark: SparkSession
    counts: dict[str, int]
    bits: dict[str, str]

    @classmethod
    def learn(cls, documents: DataFrame, text_column: str) -> "HuffmanCode":
        counts = dict(count_symbols(documents, text_column).collect())
        return cls(
            documents.sparkSession, counts, prefix_code.build_huffman_code(counts)
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "HuffmanCode":
        rows = table.collect()
        return cls(
            table.sparkSession,
            {r.symbol: r.n for r in rows},
            {r.symbol: r.code_bits for r in rows},
        )

    def to_table(self) -> DataFrame:
        rows = [
            (symbol, self.counts[symbol], bits, len(bits))
            for symbol, bits in sorted(self.bits.items())
        ]
        return create_small_df(self.spark, rows, CODE_SCHEMA)

    @property
    def corpus_bits(self) -> int:
        """The encoded size of the training corpus in bits."""
        return sum(n * len(self.bits[symbol]) for symbol, n in self.counts.items())

    def coded_length(self, text: Column) -> Column:
        """Return a text's encoded length in bits. Null counts as empty, and an unknown character raises an error."""
        broadcast_codebook = self.spark.sparkContext.broadcast(self.bits)

        @F.arrow_udf("bigint")
        def coded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = prefix_code.Encoder(broadcast_codebook.value)
            for code_points, end_offsets in (
                chunk for texts in batches for chunk in iter_code_points(texts)
            ):
                n_bits, unknown = encoder.measure(code_points, end_offsets)
                if unknown.max() >= 0:
                    raise KeyError(chr(unknown.max()))
                yield pa.array(n_bits)

        return coded_length(text)

    def encode(self, text: Column) -> Column:
        """Encode a text as a struct of ``n_bits`` and ``coded``, most significant bit first, zero-padded to whole bytes.

        Both are null if the text contains a character with no code; ``unknown_symbol`` then holds the first one.
        """
        broadcast_codebook = self.spark.sparkContext.broadcast(self.bits)

        @F.arrow_udf("n_bits bigint, coded binary, unknown_symbol string")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = prefix_code.Encoder(broadcast_codebook.value)
            for code_points, end_offsets in (
                chunk for texts in batches for chunk in iter_code_points(texts)
            ):
                n_bits, unknown = encoder.measure(code_points, end_offsets)
                distinct, inverse = np.unique(unknown, return_inverse=True)
                symbols = pa.array(
                    [
                        chr(code_point) if code_point >= 0 else None
                        for code_point in distinct
                    ],
                    pa.string(),
                )
                fields = (
                    pc.if_else(unknown < 0, values, None)
                    for values in (
                        n_bits,
                        encoder.encode(code_points, end_offsets, n_bits),
                    )
                )
                yield pa.StructArray.from_arrays(
                    [*fields, symbols.take(inverse)],
                    ["n_bits", "coded", "unknown_symbol"],
                )

        return encode(text)

    def decode(self, encoded: Column, n_chars: Column) -> Column:
        """Decode ``encoded`` into a text of ``n_chars`` characters."""
        broadcast_codebook = self.spark.sparkContext.broadcast(self.bits)

        @F.arrow_udf("string")
        def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            decoder = prefix_code.Decoder(broadcast_codebook.value)
            for payloads, lengths in batches:
                for chunk in slice_by_bytes(payloads, _CODED_BATCH_BYTES):
                    yield pa.array(
                        decoder.decode(
                            payloads[chunk].to_pylist(), np.asarray(lengths[chunk])
                        ),
                        pa.string(),
                    )

        return decode(encoded, n_chars)


def compute_encoded_sizes(documents: DataFrame, text_column: str) -> DataFrame:
    """Replace the text column with ``n_chars``, ``n_bits`` and ``bits_per_char`` under the corpus's Huffman code.

    A high ``bits_per_char`` indicates an outlier document. ``corpus_bits`` is the total across all rows.
    """
    code = HuffmanCode.learn(documents, text_column)
    return (
        documents.withColumn(
            "n_chars", F.zeroifnull(F.length(text_column)).cast("bigint")
        )
        .withColumn("n_bits", code.coded_length(F.col(text_column)))
        .withColumn("bits_per_char", F.try_divide("n_bits", "n_chars"))
        .withColumn("corpus_bits", F.lit(code.corpus_bits).cast("bigint"))
        .drop(text_column)
    )
