"""Tests that sequence packing round-trips token ids exactly and that BM25 scores match the reference formula."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm import bm25, neighbour_index, queries, vocabularies
from tallyloom.llm.neighbour_index import IDF_SCALE, NeighbourIndex
from tallyloom.llm.packing import PackingSettings, assemble_sequences, pack_documents
from tallyloom.llm.text_batches import lengths_to_offsets
from tallyloom.llm.tokenization import JsonTokenizer, TokenRuns
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support.brute_force import group_by_key
from tests.support.compare import rows
from tests.support.work import simulate_executor_loss, recorded_work

FRAGMENTS = [
    *"aZÉéßİΣ1'.,!#<|> \n\u00a0\u0301\u2003\x1c\x85😀",
    "'s",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(vocabularies.locate(None, vocabularies.WORD_BPE))
    )
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def sequence_lengths(pieces: list) -> list[int]:
    """Return the unpadded length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = []
    for spans in group_by_key(
        sorted((piece.sequence_id, piece.offset, piece.length) for piece in pieces)
    ).values():
        *starts, end = lengths_to_offsets([length for _, length in spans])
        assert starts == [offset for offset, _ in spans]
        lengths.append(end)
    return lengths


def make_bm25_scorer(corpus: dict[int, list]):
    """Return a reference BM25 scorer over the whole corpus that uses one document's distinct terms as the query."""
    term_freqs = {doc_id: Counter(terms) for doc_id, terms in corpus.items()}
    avg_length = np.mean(list(map(len, corpus.values())))
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    idf = {
        term: math.log(1 + (len(corpus) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    idf = {
        term: math.ceil(value * IDF_SCALE) / IDF_SCALE for term, value in idf.items()
    }

    def score(query_id: int, doc_id: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(corpus[doc_id]) / avg_length)
        weights = (
            idf[term] * tf * 2.2 / (tf + length_norm)
            for term, tf in term_freqs[doc_id].items()
            if term in term_freqs[query_id]
        )
        return (
            sum(math.ceil(weight * bm25.SCORE_SCALE) for weight in weights)
            / bm25.SCORE_SCALE
        )

    return score


def approx_score(score):
    """Match a score with a tolerance, since weights computed in single precision may round differently."""
    return pytest.approx(score, abs=2 / bm25.SCORE_SCALE)


@pytest.mark.parametrize("name", [vocabularies.WORD_BPE, "byte_bpe_50k.json"])
def test_json_tokenizer_matches_tokenizers_library(name):
    path = str(vocabularies.locate(None, name))
    tokenizer = JsonTokenizer.read(path)
    reference = Tokenizer.from_file(path)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.lists(
            st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        [(_, (ids, offsets))] = tokenizer.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_query_packs_each_token_once_with_minimal_padding(
    spark, sample, sample_texts, ids_of
):
    pieces = queries.packed_documents(spark, sample.folder).collect()
    pieces_by_doc = group_by_key(sorted(piece[:5] for piece in pieces))
    assert pieces_by_doc.keys() == sample_texts.keys()
    for doc_id, doc_pieces in pieces_by_doc.items():
        ids, position = ids_of(sample_texts[doc_id]), 0
        for start, length, checksum, doc_tokens in doc_pieces:
            assert (start, checksum, doc_tokens) == (
                position,
                zlib.crc32(ids[start : start + length]),
                len(ids),
            )
            position += length
        assert position == len(ids)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 4_096 and len(lengths) == math.ceil(sum(lengths) / 4_096)


def test_edge_case_rows_pack_across_shards_regardless_of_partitioning(
    spark, odd_docs, ids_of
):
    config = PackingSettings(window=100, shard_tokens=8_000)
    packed_df = pack_documents(odd_docs, config)
    pieces = packed_df.collect()
    simulate_executor_loss(spark)
    assert rows(packed_df) == rows(pack_documents(odd_docs.coalesce(1), config))

    packed_tokens = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    )
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for token in enumerate(ids_of(text))
    )
    lengths = sequence_lengths(pieces)
    assert sorted(lengths)[1:] == [100] * (len(lengths) - 1) and min(lengths) <= 100


@pytest.mark.parametrize("doc_id", ["id", "0"], ids=["copies", "one row repeated"])
def test_large_duplicate_group_is_packed_without_padding(spark, doc_id):
    docs_df = spark.range(4_000).selectExpr(
        f"{doc_id} AS doc_id", "'the same four words' AS text"
    )
    pieces = pack_documents(
        docs_df, PackingSettings(window=32, shard_tokens=2_000)
    ).collect()
    assert sequence_lengths(pieces) == [32] * 625
    assert Counter(
        piece.start + i for piece in pieces for i in range(piece.length)
    ) == dict.fromkeys(range(5), 4_000)


def test_packs_many_empty_texts_and_exact_multiples_of_window_size(spark, table):
    docs_df = spark.range(4_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, '', NULL) AS text"
    )
    assert (
        sequence_lengths(pack_documents(docs_df, PackingSettings(window=50)).collect())
        == [50] * 80
    )
    exact_fit_df = pack_documents(
        table("doc_id int, text string", [(1, "one"), (2, "one two three")]),
        PackingSettings(2),
    )
    assert rows(exact_fit_df, "sequence_id", "doc_id", "start", "length") == [
        (0, 1, 0, 2),
        (1, 2, 0, 2),
        (2, 2, 2, 2),
    ]


def test_neighbours_share_a_window_and_duplicates_do_not(table):
    seeds = ["cat dog", "stock bond", "sun rain", "dog vet"]
    neighbours = ["cat dog pet", "bond fund bank", "rain wind snow", "cat dog pet"]
    neighbours += ["cat fur paw", "stock fund loan", "sun wind fog", "vet pill cure"]
    docs_df = table(
        "doc_id int, text string",
        [(i, f"the the {text}") for i, text in enumerate(seeds + neighbours)],
    )
    packed_df = pack_documents(docs_df, PackingSettings(window=17))
    windows = group_by_key(rows(packed_df, "sequence_id", "doc_id")).values()
    actual = {
        tuple((seeds + neighbours)[doc_id] for (doc_id,) in window)
        for window in windows
    }
    assert actual == set(zip(seeds, neighbours[:4], neighbours[4:]))


def test_round_packs_only_top_k_neighbours_across_shards_in_score_order(
    as_if_huge, table, monkeypatch
):
    monkeypatch.setattr(neighbour_index, "_TERMS_PER_BLOCK", 20)
    texts = {i: generate_text(4 + i % 13, i) for i in range(60)}
    config = PackingSettings(120, rounds=1, depth=4, shard_tokens=300)
    packed_df = pack_documents(table("doc_id int, text string", texts.items()), config)
    windows = group_by_key(
        rows(packed_df, "sequence_id", "offset", "doc_id", "bm25")
    ).values()
    score = make_bm25_scorer({doc_id: text.split() for doc_id, text in texts.items()})
    candidates = texts.keys() - {window[0][1] for window in windows}
    for (_, seed, _), *neighbours in windows:
        retrieved = {
            doc_id: bm25_score
            for _, doc_id, bm25_score in neighbours
            if bm25_score is not None
        }
        assert list(retrieved.values()) == approx_score(
            sorted((score(seed, doc_id) for doc_id in retrieved), reverse=True)
        )
        assert all(
            sum(
                score(seed, candidate) > score(seed, doc_id) for candidate in candidates
            )
            < 4
            for doc_id in retrieved
        )
    assert packed_df.filter("bm25 > 0").count() >= len(windows) > 8


def test_index_search_matches_brute_force_on_sampled_seeds(table, sample_texts, ids_of):
    corpus = {
        doc_id: re.findall(r"[^\W\d_]+", text.lower())
        for doc_id, text in sample_texts.items()
    }
    records = [
        (doc_id % 7, doc_id, ids_of(" ".join(words)).astype("<u2").tobytes())
        for doc_id, words in corpus.items()
    ]
    texts_df = table("shard int, text_no bigint, ids binary", records)
    score = make_bm25_scorer(corpus)
    index = NeighbourIndex.of(texts_df, 7, 1_000, JsonTokenizer.read().word_marks(2))
    is_seed = F.col("text_no") % 50 == 0
    seeds_df = index.queries(texts_df.filter(is_seed)).selectExpr(
        "text_no AS seed_no", "int(text_no % 7) AS shard", "query"
    )
    index = index.reduced_to(texts_df.filter(~is_seed))
    for shard_radius, n_bands in [(None, 1), (1, 1), (None, 4)]:
        hits_by_seed = group_by_key(
            rows(
                index.search(seeds_df, 1, 10, shard_radius, n_bands),
                "seed_no",
                "rank",
                "text_no",
                "bm25",
            )
        )
        assert len(hits_by_seed) == 20
        for seed, hits in hits_by_seed.items():
            candidates = (
                doc_id
                for doc_id in corpus
                if doc_id % 50
                and (shard_radius is None or abs(doc_id % 7 - seed % 7) <= shard_radius)
            )
            bands = group_by_key(
                (doc_id * n_bands // 1_000, score(seed, doc_id))
                for doc_id in candidates
            ).values()
            top_scores = sorted(
                (value for band in bands for (value,) in sorted(band)[-10:] if value),
                reverse=True,
            )
            assert (
                [row[2] for row in hits]
                == approx_score(top_scores)
                == [score(seed, doc_id) for _, doc_id, _ in hits]
            )


def test_no_task_scans_full_index_with_one_seed_block_per_core(
    spark, table, ids_of, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(neighbour_index, "_SHARDS_PER_SET", 4)
    records = [
        (i, i, ids_of("cat " + "dog " * i).astype("<u2").tobytes()) for i in range(12)
    ]
    texts_df = table("shard int, text_no bigint, ids binary", records)
    index = NeighbourIndex.of(texts_df, 12, 12, JsonTokenizer.read().word_marks(2))
    [(_, query)] = rows(index.queries(texts_df.filter("text_no = 0")))
    seeds_df = table(
        "seed_no bigint, shard int, query array<bigint>", [(0, 0, query), (1, 0, query)]
    )
    with recorded_work(spark) as metrics:
        hits = rows(
            index.search(seeds_df, 3 * neighbour_index._TERMS_PER_BLOCK, 3, None),
            "seed_no",
            "rank",
            "text_no",
        )
    assert hits == [(seed, i, i) for seed in (0, 1) for i in range(3)]
    assert metrics.most_rows_in_a_task <= 4 + 2


@pytest.fixture
def eight_shards(table, ids_of):
    """Return the texts, index and seeds for eight shards of twelve texts each, assigned round-robin."""
    records = [
        (i % 8, i, ids_of(f"the {generate_text(9, i % 40)}").astype("<u2").tobytes())
        for i in range(96)
    ]
    texts_df = table("shard int, text_no bigint, ids binary", records)
    index = NeighbourIndex.of(texts_df, 8, 96, JsonTokenizer.read().word_marks(2))
    seed_rows = [
        (text_no, text_no % 8, query)
        for text_no, query in index.queries(texts_df.filter("text_no < 8")).collect()
    ]
    return (
        texts_df,
        index,
        table("seed_no bigint, shard int, query array<bigint>", seed_rows),
    )


def test_undersized_shards_are_merged_without_changing_search_results(eight_shards):
    texts_df, index, seeds_df = eight_shards
    merged_index = index
    for n_remaining, n_shards, n_bands in [(48, 4, 1), (24, 2, 8)]:
        remaining_df = texts_df.filter(F.col("text_no") >= 96 - n_remaining)
        merged_index = merged_index.reduced_to(remaining_df, merge=True)
        assert merged_index.shards.count() == merged_index.n_shards == n_shards
        hits = rows(merged_index.search(seeds_df, 1, 3, None, n_bands))
        assert hits == rows(
            index.reduced_to(remaining_df).search(seeds_df, 1, 3, None, n_bands)
        )
        assert {seed for seed, *_ in hits} == set(range(8))


def test_full_shards_are_not_merged_when_all_others_are_empty(eight_shards):
    texts_df, index, seeds_df = eight_shards
    remaining_df = texts_df.filter("shard >= 6")
    merged_index = index.reduced_to(remaining_df, merge=True).reduced_to(
        remaining_df, merge=True
    )
    assert rows(merged_index.shards, F.size("lengths")) == [(12,), (12,)]
    assert rows(merged_index.search(seeds_df, 1, 3, None)) == rows(
        index.reduced_to(remaining_df).search(seeds_df, 1, 3, None)
    )


def test_later_round_searches_fewer_shards(table, monkeypatch):
    searched_shards = []
    original_search = NeighbourIndex.search
    monkeypatch.setattr(
        NeighbourIndex,
        "search",
        lambda self, *args: searched_shards.append(self.shards)
        or original_search(self, *args),
    )
    docs_df = table(
        "doc_id int, text string",
        [(i, f"the {generate_text(6, i)}") for i in range(60)],
    )
    pack_documents(docs_df, PackingSettings(rounds=2, depth=45, shard_tokens=60))
    first_count, second_count = (shards_df.count() for shards_df in searched_shards)
    assert second_count <= first_count / 2


def test_duplicate_seeds_share_one_query_and_all_get_neighbours(table, monkeypatch):
    query_counts = []
    original_search = NeighbourIndex.search
    monkeypatch.setattr(
        NeighbourIndex,
        "search",
        lambda *args: query_counts.append(args[1].count()) or original_search(*args),
    )
    texts = ["the the cat"] * 3 + [
        f"the the cat {' '.join([word] * 4)} the the the"
        for word in ("dog", "fur", "paw")
    ]
    packed_df = pack_documents(
        table("doc_id int, text string", enumerate(texts)), PackingSettings(window=15)
    )
    windows = group_by_key(
        rows(packed_df, "sequence_id", "offset", F.col("doc_id") < 3, F.col("bm25") > 0)
    )
    assert list(windows.values()) == [[(0, True, None), (4, False, True)]] * 3
    assert set(query_counts) == {1}


def test_seed_longer_than_shard_matches_on_lowest_weight_term(table, ids_of):
    seed = generate_text(500, 1) + " zebra"
    candidates = ["piano " * 1_500, "zebra " + "violin " * 1_500]
    single_window_config = PackingSettings(len(ids_of(seed)) + 3_003, shard_tokens=400)
    packed_df = pack_documents(
        table("doc_id int, text string", enumerate([seed, *candidates])),
        single_window_config,
    )
    assert [
        row[1:] for row in rows(packed_df, "offset", "doc_id", F.col("bm25") > 0)
    ] == [(0, None), (2, True), (1, None)]


def test_window_orders_neighbours_by_descending_score(table):
    docs_df = table(
        "doc_id int, text string",
        [(i, f"the {generate_text(6, i)}") for i in range(150)],
    )
    _, *neighbours = rows(
        pack_documents(docs_df, PackingSettings(depth=150)),
        "sequence_id",
        "offset",
        "bm25",
    )
    scores = [score for sequence_id, _, score in neighbours if sequence_id == 0]
    assert len(scores) == 149 and scores == sorted(scores, reverse=True)


def test_later_rounds_fill_window_beyond_search_depth(table):
    docs_df = table(
        "doc_id int, text string",
        [(i, f"the {generate_text(6, i)}") for i in range(60)],
    )
    assert pack_documents(docs_df).filter("bm25 > 0").count() == 59


def test_shard_local_search_packs_every_token(table, ids_of):
    texts = [generate_text(4 + i % 13, i) for i in range(60)]
    shard_local_config = PackingSettings(600, rounds=2, reach=0, shard_tokens=200)
    pieces = pack_documents(
        table("doc_id int, text string", enumerate(texts)), shard_local_config
    ).collect()
    lengths = sequence_lengths(pieces)
    n_tokens = sum(len(ids_of(text)) for text in texts)
    assert (sum(lengths), len(lengths)) == (
        n_tokens,
        math.ceil(n_tokens / 600),
    ) and max(lengths) <= 600
    assert any(piece.bm25 for piece in pieces)


def test_sequences_are_assembled_and_padded(table, ids_of):
    pieces_df = pack_documents(
        table("doc_id int, text string", [(1, "two three"), (2, "two")]),
        PackingSettings(7),
    )
    actual = [
        (np.frombuffer(ids, "<u4").tolist(), *rest)
        for _, ids, *rest in rows(assemble_sequences(pieces_df, 7, 9))
    ]
    assert actual == [([*ids_of("two"), *ids_of("two three"), 9, 9], 5, [0, 2])]


@pytest.mark.parametrize("name", [vocabularies.WORD_BPE, "byte_bpe_50k.json"])
def test_word_boundaries_are_detected_from_token_ids(name):
    tokenizer = JsonTokenizer.read(str(vocabularies.locate(None, name)))
    [(_, encoded)] = tokenizer.encode(
        pa.array([" schungkeit, keitungsch schungkeit!#", "#", " the keitungsch#"])
    )
    hashes, offsets = tokenizer.word_marks(2).words(TokenRuns(*encoded))
    assert offsets.tolist() == [0, 3, 3, 5] and [
        hashes.tolist().index(word_hash) for word_hash in hashes
    ] == [0, 1, 0, 3, 1]


def test_shard_scores_match_bm25_formula():
    rng = np.random.default_rng(0)
    texts = [
        rng.zipf(1.3, length).clip(max=2**40) for length in rng.integers(1, 400, 300)
    ]
    shard = bm25.Shard.of(
        np.concatenate([text << bm25.TEXT_BITS | i for i, text in enumerate(texts)])
    )
    distinct_terms = list(map(np.unique, texts))
    lengths = np.array(list(map(len, texts)))
    doc_freqs = shard.sizes[
        np.searchsorted(shard.terms, np.concatenate(distinct_terms))
    ]
    idf = (
        np.ceil(IDF_SCALE * np.log1p((300 - doc_freqs + 0.5) / (doc_freqs + 0.5)))
        / IDF_SCALE
    )
    query_batch = bm25.QueryBatch(
        np.concatenate(distinct_terms),
        idf,
        np.arange(len(idf)),
        lengths_to_offsets(list(map(len, distinct_terms))),
    )
    scores, hits = shard.search(
        query_batch, lengths / lengths.mean(), np.array([0, 300]), 5
    )
    score = make_bm25_scorer({i: text.tolist() for i, text in enumerate(texts)})
    for seed in range(0, 300, 10):
        top_scores = sorted(
            (score(seed, doc_id) for doc_id in range(300)), reverse=True
        )[:5]
        assert (
            scores[seed, 0].tolist()
            == approx_score(top_scores)
            == [score(seed, doc_id) for doc_id in hits[seed, 0]]
        )


def test_search_prunes_queries_below_score_threshold_but_keeps_ties(monkeypatch):
    shard = bm25.Shard.of(np.arange(3) << bm25.TEXT_BITS | np.arange(3))
    scored_queries = []
    original_scores = bm25._Lists.scores
    query_batch = bm25.QueryBatch(np.arange(3), np.ones(3), np.arange(3), np.arange(4))
    score = shard.search(query_batch, np.ones(3), np.array([0, 3]), 2)[0].max()
    monkeypatch.setattr(
        bm25._Lists,
        "scores",
        lambda *args: scored_queries.extend(args[-1]) or original_scores(*args),
    )
    thresholds = score + np.array([[-1], [1], [0]]) / bm25.SCORE_SCALE
    scores, hits = shard.search(
        query_batch, np.ones(3), np.array([0, 3]), 2, thresholds
    )
    assert scores[:, 0].tolist() == [[score, 0], [0, 0], [score, 0]] and hits[
        ::2, 0, 0
    ].tolist() == scored_queries == [0, 2]


def test_short_posting_lists_score_each_document_once():
    terms, doc_ids = np.tril_indices(20)
    shard = bm25.Shard.of(terms << bm25.TEXT_BITS | doc_ids)
    query_batch = bm25.QueryBatch(
        np.arange(20), np.ones(20), np.arange(20), np.arange(21)
    )
    scores, hits = shard.search(query_batch, np.ones(1_000), np.array([0, 1_000]), 20)
    assert (
        scores[0, 0, 0] == approx_score(1)
        and (scores[:, 0] == np.tri(20) * scores[0, 0, 0]).all()
    )
    assert hits[terms, 0, doc_ids].tolist() == doc_ids.tolist()


def test_scores_of_many_high_idf_terms_sum_exactly():
    terms = np.arange(20 * 300)
    shard = bm25.Shard.of(terms << bm25.TEXT_BITS | terms // 300)
    query_batch = bm25.QueryBatch(
        terms,
        np.full(len(terms), 31.0),
        np.append(terms, 0),
        lengths_to_offsets([300] * 20 + [1]),
    )
    scores, hits = shard.search(query_batch, np.ones(20), np.array([0, 20]), 1)
    *multi_term_scores, single_term_score = scores.ravel().tolist()
    assert (
        single_term_score == approx_score(31)
        and multi_term_scores == [300 * single_term_score] * 20
        and hits.ravel().tolist() == [*range(20), 0]
    )


def test_empty_input(no_docs):
    assert rows(assemble_sequences(pack_documents(no_docs))) == []
