"""Write token ids in training order as binary shards that a trainer reads sequentially.

Documents are tokenised once and split into fixed-length sequences using a prefix sum of token counts in document id
order. A keyed Feistel permutation assigns each sequence a slot in the training order without sorting by random keys,
and each slot range is written to one file. All sequences have the same byte size, so resuming from a slot takes a
single seek.

A completed folder contains ``shard-NNNNNNNN.bin`` files, an ``index`` table and ``manifest.json``, which is written last.
"""

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.frames import arrow_schema, pin_partitioning
from tallyloom.functions.numeric import int_div
from tallyloom.llm import feistel
from tallyloom.llm.text_batches import lengths_to_offsets, iter_batch_slices
from tallyloom.llm.tokenization import ByteTokenizer, id_type
from tallyloom.operators.ordering import SEGMENT, partition_into_segments
from tallyloom.settings import SHUFFLE_PARTITIONS
from tallyloom.storage.files import absolute_uri, join_path, exists, write_small_file
from tallyloom.storage.tables import write_table

MANIFEST_FILE = "manifest.json"
INDEX_DIR = "index"

_PART_SCHEMA = "sequence_no bigint, segment int, doc_ids array<bigint>, n_tokens int, compressed binary"
_INDEX_SCHEMA = """slot bigint, file_name string, byte_offset bigint, sequence_no bigint, doc_ids array<bigint>,
    n_tokens int, bytes_crc32 bigint"""

_BATCH_ROWS = 256

# Compress sequences before storing and shuffling them, since Spark's own codec barely compresses token ids.
_ZSTD_LEVEL = 6


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. ``id_type`` is a NumPy dtype; ``end_id`` is the end-of-document and padding id."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_id: int
    key: str

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard_no, position = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard_no:08d}.bin", position * self.stride


def write_token_shards(
    docs: DataFrame,
    folder: str,
    key: str = "epoch-0",
    sequence_length: int = 4_096,
    sequences_per_shard: int = 4_096,
    vocabulary: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise ``docs`` with the tiktoken rank file ``vocabulary``, write shards to ``folder`` and return the index.

    The stored index has one row per sequence: ``slot``, ``file_name``, ``byte_offset``, ``sequence_no`` in corpus
    order, the source ``doc_ids``, ``n_tokens`` before padding, and ``bytes_crc32``. The corpus is ordered by id (nulls
    first), then by text hash. Only its last sequence is padded, and the output is independent of input row order and
    partitioning. ``docs`` is read more than once, so checkpoint it first if it is expensive to compute.

    Rows are not deduplicated. A null or empty text produces only the end id, a long text spans multiple sequences, an
    empty table produces no shards, and other columns are ignored. Executors write each shard to a hidden temporary
    file through ``pyarrow.fs`` and then rename it, so a failed task leaves no partial shard. A completed folder is
    never overwritten.
    """
    spark = docs.sparkSession
    tokenizer = ByteTokenizer.read(vocabulary)
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("sequence_length and sequences_per_shard must be positive")
    if exists(spark, join_path(folder, MANIFEST_FILE)):
        raise InputError(f"{folder} already holds finished shards")

    encoded = _tokenise_documents(docs, id_column, text_column, tokenizer)
    sort_columns = ["doc_id", "text_hash"]
    # The token count and the sequence split reuse the same shuffle output, so each text is tokenised only once.
    segments = pin_partitioning(
        partition_into_segments(encoded, [], sort_columns, large_rows=True)
    )
    sizes = dict(segments.groupBy(SEGMENT).sum("n_tokens").collect())
    offsets = lengths_to_offsets(
        [sizes.get(segment, 0) for segment in range(max(sizes, default=0) + 1)]
    ).tolist()
    ordered = segments.sortWithinPartitions(SEGMENT, *sort_columns).select(
        SEGMENT, "doc_id", "compressed"
    )
    dtype = id_type(tokenizer.end_id + 1).str
    n_sequences = -(-offsets[-1] // sequence_length)
    manifest = Manifest(
        n_sequences, sequence_length, sequences_per_shard, dtype, tokenizer.end_id, key
    )
    parts = _map_partitions(
        ordered,
        partial(_split_into_sequences, firsts=offsets, manifest=manifest),
        _PART_SCHEMA,
    )

    write = partial(_write_shards, uri=absolute_uri(spark, folder), manifest=manifest)
    index = write_table(
        _map_partitions(_partition_by_slot(parts, manifest), write, _INDEX_SCHEMA),
        folder,
        INDEX_DIR,
    )
    write_small_file(
        spark, folder, MANIFEST_FILE, json.dumps(asdict(manifest), indent=2) + "\n"
    )
    return index


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a completed folder's sequences in training order from ``first_slot``. No Spark session is required."""
    file_system, root = FileSystem.from_uri(folder)
    with file_system.open_input_stream(join_path(root, MANIFEST_FILE)) as stream:
        manifest = Manifest(**json.loads(stream.read()))
    for file_name, locations in groupby(
        map(manifest.locate, range(first_slot, manifest.n_sequences)), itemgetter(0)
    ):
        with file_system.open_input_file(join_path(root, file_name)) as shard:
            for _, offset in locations:
                yield np.frombuffer(
                    shard.read_at(manifest.stride, offset), manifest.id_type
                )


def _map_partitions(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a tuple generator to each partition. Rows are large, so Python's per-row overhead is relatively small."""
    row_type = pa.struct(arrow_schema(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            tuple(value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        while rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(transform_batches, schema)


def _tokenise_documents(
    docs: DataFrame, id_column: str, text_column: str, tokenizer: ByteTokenizer
) -> DataFrame:
    @F.arrow_udf("n_tokens bigint, compressed binary")
    def tokenise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress = zstandard.ZstdCompressor(_ZSTD_LEVEL).compress
        for texts in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch)
        ):
            encoded = [tokenizer.encode(text.as_py()) for text in texts]
            columns = [
                list(map(len, encoded)),
                [compress(ids.tobytes()) for ids in encoded],
            ]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "compressed"])

    texts = docs.select(
        F.col(id_column).cast("bigint"), F.coalesce(text_column, F.lit(""))
    ).toDF("doc_id", "text")
    encoded = texts.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        tokenise("text").alias("tokens"),
    )
    return encoded.select("doc_id", "text_hash", "tokens.*")


def _split_into_sequences(
    docs: Iterator[tuple], firsts: list[int], manifest: Manifest
) -> Iterator[tuple]:
    """Yield each segment's part of every sequence it overlaps. ``firsts`` holds each segment's starting token offset."""
    compress = zstandard.ZstdCompressor(_ZSTD_LEVEL).compress
    length = manifest.sequence_length
    decompress = zstandard.ZstdDecompressor().decompress
    for segment, segment_docs in groupby(docs, itemgetter(0)):
        (sequence_no, position), doc_ids, chunks = (
            divmod(firsts[segment], length),
            [],
            [],
        )
        for _, doc_id, compressed in segment_docs:
            ids = np.frombuffer(decompress(compressed), manifest.id_type)
            while len(ids):
                chunk = ids[: length - position]
                ids = ids[length - position :]
                doc_ids.append(doc_id)
                chunks.append(chunk)
                position += len(chunk)
                if position == length:
                    yield sequence_no, segment, doc_ids, sum(
                        map(len, chunks)
                    ), compress(b"".join(chunks))
                    sequence_no = sequence_no + 1
                    doc_ids = []
                    chunks = []
                    position = 0
        if chunks:
            yield sequence_no, segment, doc_ids, sum(map(len, chunks)), compress(
                b"".join(chunks)
            )


def _partition_by_slot(parts: DataFrame, manifest: Manifest) -> DataFrame:
    """Range-partition by slot, keeping shards whole. Slots are dense, so the ranges are balanced without sampling."""

    @F.arrow_udf("bigint")
    def assign_slot(sequence_numbers: pa.Array) -> pa.Array:
        return pa.array(
            feistel.permute(
                np.asarray(sequence_numbers), manifest.n_sequences, manifest.key
            )
        )

    with_slots = parts.select(assign_slot("sequence_no").alias("slot"), "*")
    n_shards = max(1, -(-manifest.n_sequences // manifest.sequences_per_shard))
    n_partitions = min(n_shards, SHUFFLE_PARTITIONS.of(parts.sparkSession))
    partition_id = int_div(
        int_div(F.col("slot"), manifest.sequences_per_shard) * n_partitions, n_shards
    )
    return with_slots.repartitionById(
        n_partitions, partition_id.cast("int")
    ).sortWithinPartitions("slot", "segment")


def _merge_sequence_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
    for group_key, sequence_parts in groupby(parts, itemgetter(0, 1)):
        *_, doc_ids, n_tokens, compressed = zip(*sequence_parts)
        yield *group_key, list(chain(*doc_ids)), sum(n_tokens), b"".join(
            map(zstandard.decompress, compressed)
        )


def _write_shards(
    parts: Iterator[tuple], uri: str, manifest: Manifest
) -> Iterator[tuple]:
    file_system, root = FileSystem.from_uri(uri)
    file_system.create_dir(root)
    padding = np.full(
        manifest.sequence_length, manifest.end_id, manifest.id_type
    ).tobytes()
    for file_name, sequences in groupby(
        _merge_sequence_parts(parts), lambda sequence: manifest.locate(sequence[0])[0]
    ):
        temp_path = join_path(root, f".{file_name}.{uuid4().hex}")
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as shard:
            for slot, *metadata, token_bytes in sequences:
                record = (token_bytes + padding)[: manifest.stride]
                shard.write(record)
                yield slot, *manifest.locate(slot), *metadata, zlib.crc32(record)
        file_system.move(temp_path, join_path(root, file_name))
