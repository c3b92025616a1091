"""Test closed syncmers against their definition, and their use in similarity scoring and passage alignment."""

import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyloom.llm import syncmers
from tallyloom.llm.successive_likeness import compare_with_next
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support.compare import assert_rows, rows
from tests.support.work import get_executed_plan


def smer_hash(words: list[str]) -> int:
    """Reproduce Spark's xxhash64 of several strings: each hash seeds the next, and the result is signed."""
    value = 42
    for word in words:
        value = xxh64_intdigest(word.encode(), value)
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("k, s", [(5, 1), (9, 3), (2, 1)])
def test_anchors_are_kmers_with_min_smer_at_either_end(table, k, s):
    words = (generate_text(600, 1) + " same" * 12 + " " + generate_text(30, 1)).split()
    fingerprints_df = syncmers.fingerprint_documents(
        table("text string", [(" ".join(words),)]), k=k, s=s
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(fingerprints_df))
    [((positions, hashes),)] = rows(fingerprints_df, "fingerprint")

    smers = [smer_hash(words[pos : pos + s]) for pos in range(len(words) - s + 1)]
    kmers = {pos: smers[pos : pos + k - s + 1] for pos in range(len(words) - k + 1)}
    assert positions == [
        pos
        for pos, smer_hashes in kmers.items()
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])
    ]
    assert np.diff(positions).max() <= k - s
    anchor_kmers = [tuple(words[pos : pos + k]) for pos in positions]
    assert (
        len(set(anchor_kmers))
        == len(set(hashes))
        == len(set(zip(anchor_kmers, hashes)))
        < len(hashes)
    )


def test_similarity_reflects_full_text_overlap(table):
    prefix = generate_text(1_000, 1)
    suffix = generate_text(1_000, 2)
    unrelated = generate_text(1_000, 3)
    cases = [
        (f"{prefix} {suffix}", f"{prefix}\n{suffix} ", 1),
        (f"{prefix} {suffix}", f"{suffix} {prefix}", pytest.approx(1, abs=0.02)),
        (f"{prefix} {suffix}", f"{prefix} {unrelated}", pytest.approx(1 / 3, abs=0.04)),
        (prefix, unrelated, 0),
        (
            "漢字のテキストは空白なしで続く長い文章です",
            "前置き漢字のテキストは空白なしで続く長い文章です",
            pytest.approx(0.85, abs=0.15),
        ),
        ("two words", "two others", 0),
        (None, "", 1),
        (None, prefix, 0),
    ]
    pairs_df = table(
        "no int, a string, b string", [(i, a, b) for i, (a, b, _) in enumerate(cases)]
    )
    similarity_df = pairs_df.select(
        "no", syncmers.fingerprint_similarity(*map(syncmers.syncmer_fingerprint, "ab"))
    )
    assert rows(similarity_df) == [
        (i, expected) for i, (_, _, expected) in enumerate(cases)
    ]


def test_similarity_to_next_and_edited_documents_matches_reference(
    sample_docs, sample_texts
):
    def extract_anchor_features(text: str) -> set[tuple]:
        hashes = [smer_hash([word]) for word in text.split()]
        kmers = enumerate(zip(*(hashes[offset:] for offset in range(5))))
        anchors = [
            (pos, kmer) for pos, kmer in kmers if min(kmer) in (kmer[0], kmer[-1])
        ] or [(0, tuple(hashes))]
        return {
            (kmer, next_pos - pos, next_kmer)
            for (pos, kmer), (next_pos, next_kmer) in pairwise(anchors)
        } | {anchors[-1][1]}

    def jaccard(left: str, right: str) -> float:
        return len(
            (left_features := extract_anchor_features(left))
            & (right_features := extract_anchor_features(right))
        ) / len(left_features | right_features)

    texts = list(sample_texts.values())
    pairs = zip(sample_texts, texts, [*texts[1:], texts[0]])
    result_df = compare_with_next(
        sample_docs,
        lambda text, next_text: F.concat(text, F.left(next_text, F.lit(99))),
    )
    expected = [
        (doc_id, jaccard(text, text + next_text[:99]), jaccard(text, next_text))
        for doc_id, text, next_text in pairs
    ]
    assert_rows(result_df.select("doc_id", "near_edited", "near_next"), expected)


def test_locates_shared_passage_in_both_documents(table):
    passage = generate_text(60, 0)
    records = [
        (1, f"{generate_text(100, 1)} {passage} {generate_text(20, 2)}"),
        (2, f"{generate_text(7, 3)} {passage}"),
        (3, generate_text(99, 4)),
    ] * 2
    fingerprints_df = syncmers.fingerprint_documents(
        table("doc_id int, text string", records)
    )
    pairs_df = table(
        "left_id int, right_id int", [(1, 2), (1, 2), (1, 3), (1, 404), (None, 2)]
    )
    [(left_id, right_id, left_start, right_start, length)] = rows(
        syncmers.find_shared_passages(pairs_df, fingerprints_df)
    )
    assert (left_id, right_id, left_start - right_start) == (1, 2, 93)
    assert 100 <= left_start <= 103 and 157 <= left_start + length <= 160


def test_edge_case_rows(odd_docs):
    fingerprints_df = syncmers.fingerprint_documents(odd_docs)
    assert fingerprints_df.columns == odd_docs.columns
    result_rows = rows(
        fingerprints_df.select(
            "doc_id", syncmers.digest(F.col("fingerprint")), "fingerprint.positions"
        )
    )
    digests, positions = (
        {row[0]: row[field] for row in result_rows} for field in (1, 2)
    )
    assert (
        len(result_rows) == len(EDGE_CASE_ROWS)
        and digests[1] == digests[2] == digests[3]
        and digests[8] == digests[9]
    )
    assert len(set(digests.values())) == len(digests) - 3
    assert positions[1] == positions[7] == [0] and positions[6][-1] > 29_990


def test_empty_input(no_docs):
    assert rows(syncmers.fingerprint_documents(no_docs)) == []
