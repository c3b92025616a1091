"""Tests for forward-backward against enumerated segmentations, and for the classifier on held-out documents."""

import math
import re
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyloom.llm import language_id, queries, vocabularies
from tallyloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tallyloom.llm.piece_lattice import UNKNOWN_PIECE_ID, Lattice, PieceTrie
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_document,
    generate_text,
)
from tests.support.compare import assert_rows, rows

PIECES = sorted(["a", "b", "ab", "ba", "aab", "abab", "cb", "😀a"])
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(PIECES) + 1), 2).T


def iter_segmentations(word: str) -> Iterator[list[int]]:
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if end == 1 or word[:end] in PIECES:
            piece_id = (
                PIECES.index(word[:end]) + 1
                if word[:end] in PIECES
                else UNKNOWN_PIECE_ID
            )
            yield from ([piece_id, *rest] for rest in iter_segmentations(word[end:]))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abc😀", min_size=1, max_size=8), min_size=1, max_size=6))
def test_lattice_sums_over_all_segmentations(words):
    lattice = Lattice(PieceTrie(PIECES), words)
    weights = np.arange(1, len(words) + 1)
    likelihoods = np.array(
        [
            sum(PROBABILITIES[path].prod(axis=0) for path in iter_segmentations(word))
            for word in words
        ]
    )
    assert lattice.log_likelihoods(np.log(PROBABILITIES)) == pytest.approx(
        np.log(likelihoods)
    )

    expected_counts = np.zeros(len(PROBABILITIES))
    for word, weight, likelihood in zip(words, weights, likelihoods[:, 0]):
        for path in iter_segmentations(word):
            np.add.at(
                expected_counts,
                path,
                weight * PROBABILITIES[path, 0].prod() / likelihood,
            )
    assert lattice.expected_counts(
        np.log(PROBABILITIES[:, 0]), weights
    ) == pytest.approx(expected_counts)


def test_very_long_word_is_not_truncated():
    lattice = Lattice(PieceTrie(PIECES), ["b", "b" * 2_000_000, "bb"])
    piece_id = PIECES.index("b") + 1
    scores = lattice.log_likelihoods(np.log(PROBABILITIES))[:, 0]
    assert scores / math.log(PROBABILITIES[piece_id, 0]) == pytest.approx(
        [1, 2_000_000, 2]
    )
    assert lattice.expected_counts(np.log(PROBABILITIES[:, 0]), np.ones(3))[
        piece_id
    ] == pytest.approx(2_000_003)


def forward_log_likelihood(
    word: str, piece_ids: dict[str, int], log_probabilities: np.ndarray
) -> np.ndarray:
    log_alphas = [np.zeros(log_probabilities.shape[1:])]
    for end in range(1, len(word) + 1):
        starts = [
            start
            for start in range(max(0, end - 20), end)
            if start == end - 1 or word[start:end] in piece_ids
        ]
        path_scores = [
            log_alphas[start]
            + log_probabilities[piece_ids.get(word[start:end], UNKNOWN_PIECE_ID)]
            for start in starts
        ]
        log_alphas.append(np.logaddexp.reduce(path_scores))
    return log_alphas[-1]


@pytest.mark.parametrize("parts", [["abc"], ["ab"], [*"ab😀c"]])
def test_pieces_match_at_any_offset_in_very_long_word(parts):
    word = "b" + "".join(np.random.default_rng(1).choice(parts, 1_024))
    piece_ids = {piece: i for i, piece in enumerate(PIECES, start=1)}
    log_probs = np.log(PROBABILITIES)
    lattice = Lattice(PieceTrie(PIECES), [word])
    assert lattice.log_likelihoods(log_probs)[0] == pytest.approx(
        forward_log_likelihood(word, piece_ids, log_probs), rel=1e-12
    )
    # A piece's expected count is the gradient of the log likelihood with respect to its log probability.
    perturbed = forward_log_likelihood(
        word, piece_ids, log_probs[:, :1] + 1e-6 * np.eye(len(log_probs))
    )
    gradients = (
        perturbed - forward_log_likelihood(word, piece_ids, log_probs[:, 0])
    ) / 1e-6
    assert lattice.expected_counts(log_probs[:, 0], np.array([3])) == pytest.approx(
        3 * gradients, abs=0.01
    )


def test_scores_match_reference_forward_algorithm(sample_docs):
    model = fit_language_model(sample_docs)
    vocab_path = str(vocabularies.locate(None, vocabularies.SENTENCEPIECE_BPE))
    pieces = {
        piece.lower()
        for piece in map(
            SentencePieceProcessor(model_file=vocab_path).id_to_piece, range(32_000)
        )
    }
    piece_ids = {
        piece: lookup_piece_id(model.trie, piece)
        for piece in pieces
        if re.fullmatch("▁?[a-zß-öø-ÿ]*", piece)
    }
    prefixes_df = sample_docs.filter("doc_id < 40").select(
        F.left("text", F.col("doc_id") + 3).alias("text")
    )
    for text, predicted, score, surprise in rows(
        identify_languages(prefixes_df, model).dropna()
    ):
        normalized = "".join(
            f"▁{word}" for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        log_likelihoods = forward_log_likelihood(
            normalized, piece_ids, model.log_probabilities
        )
        best = (log_joint := log_likelihoods + model.log_priors).argmax()
        assert (predicted, score) == (
            model.languages[best],
            pytest.approx(1 / np.exp(log_joint - log_joint[best]).sum()),
        )
        assert surprise == pytest.approx(
            -log_likelihoods[best] / len(normalized) / model.usual_costs[best]
        )


def lookup_piece_id(trie: PieceTrie, piece: str) -> int:
    states = np.zeros(1, np.int64)
    for character in piece:
        _, states, piece_ids = trie.advance(states, np.array([ord(character)]))
    return piece_ids[0]


def test_model_round_trip_preserves_predictions(spark, odd_docs, output):
    language_id.write_language_model(
        spark, model := fit_language_model(odd_docs), output
    )
    models = model, language_id.read_language_model(spark, output)
    assert_rows(
        *(
            rows(identify_languages(odd_docs, m), "lang_pred", "score", "surprise")
            for m in models
        )
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample, sample_docs, tmp_path
):
    predictions_df = queries.document_languages(spark, sample.folder)
    labels = dict(rows(sample_docs, "doc_id", "lang"))
    predictions = rows(predictions_df)
    assert len(predictions) == len(labels) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert (
        np.mean(
            [
                labels[doc_id] == language
                for doc_id, held_out, language, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )

    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, held_out, *_ in predictions if held_out]
    )
    mislabelled_df = sample_docs.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(queries.document_languages(spark, str(tmp_path)), predictions)


def test_edge_case_rows(odd_docs, table):
    model = fit_language_model(odd_docs)
    predictions = rows(
        identify_languages(odd_docs, model), "doc_id", "lang", "lang_pred", "score"
    )
    assert model.languages == ["de", "en"] and len(predictions) == len(EDGE_CASE_ROWS)
    for doc_id, language, predicted, score in predictions:
        if doc_id in (1, 2, 3, 4):
            assert (predicted, score) == ("und", 0)
        else:
            assert (
                predicted in ([language] if language else model.languages)
                and 0.5 <= score <= 1
            )

    filtered_df = filter_by_language(
        odd_docs.filter("lang IS NOT NULL"), model, languages=["de"]
    )
    assert (
        filtered_df.columns == odd_docs.columns
        and rows(filtered_df, "lang", "score") == [("de", "extra")] * 3
    )
    mostly_german_df = table(
        "text string",
        [(generate_text(2_000, 1) + " " + generate_text(20_000, 2, "de"),)],
    )
    assert rows(identify_languages(mostly_german_df, model), "lang_pred") == [("de",)]


def test_ties_are_broken_alphabetically(table):
    docs_df = table(
        DOCUMENTS_SCHEMA, [make_document(1, "same", "b"), make_document(2, "same", "a")]
    )
    assert (
        rows(
            identify_languages(docs_df, fit_language_model(docs_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_model_fitted_on_empty_input_predicts_undetermined(no_docs, odd_docs):
    model = fit_language_model(no_docs)
    assert (
        rows(identify_languages(no_docs, model))
        == rows(filter_by_language(odd_docs, model), "doc_id")
        == []
    )
    assert set(rows(identify_languages(odd_docs, model), "lang_pred", "score")) == {
        ("und", 0)
    }
