"""Test the keyed Feistel permutation and the round trip from texts to token shards and back."""

import hashlib
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.llm import feistel, queries
from tallyloom.llm.token_shards import read_sequences, write_token_shards
from tallyloom.llm.tokenization import ByteTokenizer
from tallyloom.session import configured
from tests.llm.corpora import generate_text
from tests.support.compare import rows


@pytest.fixture(scope="module")
def tokenizer() -> ByteTokenizer:
    return ByteTokenizer.read()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1_024, 1_025, 70_001])
def test_permutation_is_bijective(size):
    assert sorted(feistel.permute(np.arange(size), size, "key")) == list(range(size))


@pytest.mark.parametrize("size", [1, 5, 1_025, 10**15])
def test_permutation_matches_reference_feistel_network(size):
    def mix64(value: int) -> int:
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def permute_index(index: int) -> int:
        left, right = divmod(index, modulus)
        for round_key in struct.unpack("<8Q", hashlib.shake_128(b"key").digest(64)):
            left, right = right, left ^ mix64((right + round_key) % 2**64) % modulus
        return (
            index if (index := left * modulus + right) < size else permute_index(index)
        )

    modulus = next(2**bits for bits in range(33) if 4**bits >= size)
    indices = range(min(size, 2_000))
    assert feistel.permute(np.array(indices), size, "key").tolist() == list(
        map(permute_index, indices)
    )


def test_slot_depends_only_on_key_and_index():
    indices, size = np.arange(5_000), 10**15
    slots = feistel.permute(indices, size, "one")
    other_key_slots = feistel.permute(indices, size, "two")
    assert np.array_equal(feistel.permute(indices[::7], size, "one"), slots[::7])
    assert np.corrcoef(
        [indices, slots, other_key_slots, np.roll(slots, 1)]
    ) == pytest.approx(np.eye(4), abs=0.05)
    with pytest.raises(ValueError, match="0 to 9"):
        feistel.permute(indices, 10, "one")


def test_long_text_matches_unchunked_encoding_and_long_runs_round_trip(tokenizer):
    text = generate_text(20_000, 0).replace("ed ", "ed \n  ")
    assert tokenizer.encode(text).tolist() == [
        *tokenizer.encoding.encode_ordinary(text),
        tokenizer.end_id,
    ]
    for run in (" " * 1_100_000, "é" * 100_000):
        assert tokenizer.encoding.decode(tokenizer.encode(run)[:-1].tolist()) == run


@pytest.mark.parametrize("separator", ["\n", "\t", "。", "+", ""])
def test_long_text_without_spaces_matches_unchunked_encoding(tokenizer, separator):
    text = generate_text(30_000, 0).replace(" ", separator)
    assert tokenizer.encode(text).tolist() == [
        *tokenizer.encoding.encode_ordinary(text),
        tokenizer.end_id,
    ]


@pytest.mark.parametrize("after", ["", "word", "\x1c", "'s", "\nword"])
def test_long_whitespace_runs_match_unchunked_encoding(tokenizer, after):
    for text in (
        "one" + whitespace * 20_001 + after
        for whitespace in (" ", "\n", "\u3000\xa0\t ")
    ):
        assert tokenizer.encode(text).tolist() == [
            *tokenizer.encoding.encode_ordinary(text),
            tokenizer.end_id,
        ]


def test_edge_case_rows_round_trip_through_shards(odd_docs, tokenizer, output):
    index = rows(
        write_token_shards(
            odd_docs, output, sequence_length=500, sequences_per_shard=16
        )
    )
    sequences = list(read_sequences(output))
    assert (
        [row[0] for row in index]
        == list(range(len(sequences)))
        == sorted(row[3] for row in index)
    )
    slots = feistel.permute(np.array([row[3] for row in index]), len(index), "epoch-0")
    assert slots.tolist() == list(range(len(index)))
    for (_, shard_name, offset, _, _, n_tokens, checksum), token_ids in zip(
        index, sequences
    ):
        assert (
            Path(output, shard_name).read_bytes()[offset : offset + 1_000]
            == token_ids.tobytes()
        )
        assert zlib.crc32(token_ids) == checksum and set(token_ids[n_tokens:]) <= {
            tokenizer.end_id
        }
    assert {
        shard.stat().st_size for shard in sorted(Path(output).glob("*.bin"))[:-1]
    } == {16_000}
    assert sum(row[5] < 500 for row in index) <= 1

    decoded_docs, token_buffer = [], []
    for slot, _, _, _, doc_ids, n_tokens, _ in sorted(index, key=lambda row: row[3]):
        doc_id_iter = iter(doc_ids)
        for token in sequences[slot][:n_tokens].tolist():
            token_buffer.append(token)
            if token == tokenizer.end_id:
                decoded_docs.append(
                    (next(doc_id_iter), tokenizer.encoding.decode(token_buffer[:-1]))
                )
                token_buffer = []
    sorted_df = odd_docs.select("doc_id", "text").orderBy("doc_id")
    assert decoded_docs == [(row.doc_id, row.text or "") for row in sorted_df.collect()]


def test_shards_are_independent_of_partitioning_and_row_order(spark, table, tmp_path):
    docs = table(
        "doc_id int, text string",
        [(i % 11 or None, generate_text(i % 9, i)) for i in range(40)],
    )

    def write_and_read(df, n_partitions: int) -> tuple:
        output_dir = tmp_path / str(n_partitions)
        with configured(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            index = rows(
                write_token_shards(
                    df, str(output_dir), sequence_length=100, sequences_per_shard=2
                )
            )
        return index, [shard.read_bytes() for shard in sorted(output_dir.glob("*.bin"))]

    assert (
        write_and_read(docs, 8)
        == write_and_read(docs.orderBy(F.desc("text")).coalesce(1), 1)
        == write_and_read(docs.repartition(7), 30)
    )


def test_reader_resumes_at_any_slot_and_order_depends_only_on_key(table, tmp_path):
    docs = table(
        "doc_id int, text string", [(i, generate_text(100, i)) for i in range(9)]
    )

    def write_and_read(dir_name: str, key: str) -> list[bytes]:
        write_token_shards(
            docs,
            str(tmp_path / dir_name),
            key,
            sequence_length=64,
            sequences_per_shard=5,
        )
        return [
            token_ids.tobytes()
            for token_ids in read_sequences(str(tmp_path / dir_name))
        ]

    baseline = write_and_read("a 50%", "one")
    with_same_key = write_and_read("b", "one")
    with_other_key = write_and_read("c", "two")
    assert baseline == with_same_key != with_other_key and sorted(baseline) == sorted(
        with_other_key
    )
    for slot in (4, 5, len(baseline)):
        assert [
            token_ids.tobytes()
            for token_ids in read_sequences(str(tmp_path / "b"), slot)
        ] == baseline[slot:]
    with pytest.raises(InputError, match="already holds"):
        write_and_read("b", "two")


def test_query_covers_all_tokens(spark, sample, sample_texts, tokenizer):
    index = rows(queries.training_shards(spark, sample.folder), "doc_ids", "n_tokens")
    assert {doc_id for doc_ids, _ in index for doc_id in doc_ids} == sample_texts.keys()
    assert sum(n for _, n in index) == sum(
        len(tokenizer.encode(text)) for text in sample_texts.values()
    )


def test_empty_input(no_docs, output):
    assert (
        rows(write_token_shards(no_docs, output)) == list(read_sequences(output)) == []
    )
