"""Test SimHash fingerprints and near-duplicate clusters against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyloom.llm import gray_index, queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_text,
    reference_connected_components,
)
from tests.support.compare import assert_rows, rows


def reference_simhash(text: str | None, shingle_words: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + shingle_words])
        for start in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_duplicate_groups(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (a, b)
        for (a, hash_a), (b, hash_b) in pairs
        if (hash_a ^ hash_b).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def generate_near_duplicate_fingerprints(n: int) -> list[int]:
    """Generate fingerprints by flipping up to seven bits of an earlier one, so chains form and many share a band."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, 2**63, 0x0123456789ABCDEF]
    while len(fingerprints) < n:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        )
    return rng.sample(fingerprints, n)


def test_query_matches_reference(spark, sample, sample_texts):
    expected = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    components = reference_duplicate_groups(expected)
    assert len(set(components.values())) < len(components)
    result_df = queries.simhash_duplicates(spark, sample.folder)
    assert_rows(
        result_df,
        [
            (doc_id, f"{value:016x}", components[doc_id])
            for doc_id, value in expected.items()
        ],
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(table):
    result_df = simhash.compute_simhashes(
        table("doc_id int, text string", [(1, " One\ttwo  É ")])
    )
    assert rows(
        result_df.select(F.col("fingerprint") == F.xxhash64(F.lit("one two É")))
    ) == [(True,)]


def test_bit_counts_do_not_overflow_on_long_text(table):
    docs = table("doc_id int, text string", [(1, "a " * 200_000)])
    assert rows(simhash.compute_simhashes(docs, shingle_words=1)) == [
        (1, to_signed_int64(reference_simhash("a")))
    ]


@pytest.mark.parametrize(
    "max_distance, page_rows", [(4, 16), (4, simhash.PAGE_ROWS), (0, 16), (6, 100)]
)
def test_clustering_finds_edges_across_pages(table, max_distance, page_rows):
    fingerprints = dict(enumerate(generate_near_duplicate_fingerprints(500)))
    fingerprints_df = table(
        "doc_id bigint, fingerprint bigint",
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
    )
    clusters_df = simhash.cluster_by_hamming_distance(
        fingerprints_df, max_distance, page_rows
    )
    assert dict(
        rows(clusters_df, "doc_id", "component_id")
    ) == reference_duplicate_groups(fingerprints, max_distance)


@pytest.mark.parametrize("n_rows, n_bands", [(10**6, 5), (10**9, 15), (10**11, 35)])
def test_wider_bands_for_large_tables_miss_no_edges(
    table, monkeypatch, n_rows, n_bands
):
    bands = simhash._bands(n_rows, 4)
    fingerprints = dict(enumerate(generate_near_duplicate_fingerprints(500)))
    monkeypatch.setattr(simhash, "_bands", lambda *_: bands)
    fingerprints_df = table(
        "doc_id bigint, fingerprint bigint",
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
    )
    assert dict(
        rows(
            simhash.cluster_by_hamming_distance(fingerprints_df, page_rows=16),
            "doc_id",
            "component_id",
        )
    ) == reference_duplicate_groups(fingerprints)
    assert len(bands[0]) == n_bands and n_rows >> bands[1] < 2_048


@pytest.mark.parametrize("n_other", [None, 1, 77])
def test_index_returns_each_pair_within_distance_exactly_once(n_other):
    fingerprints = sorted(generate_near_duplicate_fingerprints(900))
    other_fingerprints = fingerprints[:n_other]
    index = gray_index.build_index(np.array(fingerprints, np.uint64))
    other_index = (
        gray_index.build_index(np.array(other_fingerprints, np.uint64))
        if n_other
        else index
    )
    actual_pairs = [
        pair
        for batch in gray_index.find_hamming_pairs(index, other_index, 4)
        for pair in zip(*batch)
    ]
    close_pairs = [
        (i, j)
        for i, a in enumerate(fingerprints)
        for j, b in enumerate(other_fingerprints)
        if (a ^ b).bit_count() <= 4
    ]
    assert sorted(actual_pairs) == [(i, j) for i, j in close_pairs if n_other or i < j]


def test_edge_case_rows(odd_docs):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    components = reference_duplicate_groups(
        {doc_id: value for doc_id, value in fingerprints.items() if doc_id is not None}
    )
    assert (components[3], components[9]) == (1, 8)
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), components.get(doc_id))
        for doc_id, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(simhash.cluster_by_simhash(odd_docs), expected)

    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert rows(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "extra") for doc_id in sorted(set(components.values()))
    ]


def test_drops_near_duplicate_and_keeps_distinct_text(table):
    text = generate_text(3_000, 1)
    docs = table(
        "key int, body string",
        [(2, text), (1, text.upper() + " end"), (3, generate_text(3_000, 2))],
    )
    assert rows(simhash.drop_near_duplicates(docs, "key", "body"), "key") == [
        (1,),
        (3,),
    ]


def test_duplicate_id_tiebreak_is_independent_of_row_order(table):
    records = [(1, "the same text", source) for source in ["a", "b", None, "c"]]
    input_dfs = (
        table("doc_id int, text string, source string", ordering).coalesce(1)
        for ordering in (records, records[::-1])
    )
    forward_rows, reversed_rows = (
        rows(simhash.drop_near_duplicates(df)) for df in input_dfs
    )
    assert forward_rows == reversed_rows and len(forward_rows) == 1


def test_empty_input(no_docs):
    assert rows(simhash.cluster_by_simhash(no_docs)) == []
