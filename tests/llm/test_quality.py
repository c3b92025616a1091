"""Test the quality classifier against the regularised discriminant formula and on held-out labels."""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import quality, queries
from tallyloom.llm.text_statistics import FEATURE_NAMES, compute_text_statistics
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support.compare import assert_rows, rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_are_correct_and_independent_of_batching():
    texts = ["a a BB!! 7\n\na a BB!! 7", None, "7 End.", ""]
    features = compute_text_statistics(pa.array(texts))
    assert np.array_equal(
        features,
        np.vstack(
            [compute_text_statistics(pa.array([text], pa.string())) for text in texts]
        ),
    )
    assert not features[[1, 3]].any()
    assert np.expm1(features[0, :3]) == pytest.approx([8, 14 / 8, 4])
    counts = dict(zip(FEATURE_NAMES[3:], np.sin(features[0, 3:]) ** 2 * (8 + 10)))
    expected = {
        "short_words": 4,
        "shouted_words": 2,
        "repeated_words": 5,
        "stuttered_words": 2,
        "sentence_ends": 0,
    }
    assert {name: counts[name] for name in expected} == pytest.approx(expected)


def test_scores_match_regularised_discriminant(table):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400)
    features = rng.normal(
        labels[:, None] / 3, 1 + labels[:, None] / 4, (400, len(FEATURE_NAMES))
    )
    train_df = table(
        "features array<double>, label int", zip(features.tolist(), labels.tolist())
    )
    model = quality.fit_quality_model(train_df, pooling=0.3, shrinkage=0.2)

    features_by_class = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
    ) / len(features)

    def joint_density(samples: np.ndarray) -> np.ndarray:
        covariance = 0.8 * (
            0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        ) + 0.2 * np.diag(np.diag(pooled_cov))
        centered = features - samples.mean(axis=0)
        exponent = -(centered @ np.linalg.inv(covariance) * centered).sum(axis=1) / 2
        return (
            (len(samples) + 1) * np.exp(exponent) / np.sqrt(np.linalg.det(covariance))
        )

    negative_density, positive_density = map(joint_density, features_by_class)
    assert model.probabilities(features) == pytest.approx(
        positive_density / (negative_density + positive_density)
    )


def reference_text_statistics(text: str) -> list[float]:
    words = [word.decode() for word in text.encode().split()]
    lines = list(filter(None, text.split("\n")))
    bigrams = list(pairwise([None, *words]))
    counts = [
        sum(word.isalpha() and len(word) <= 3 for word in words),
        sum(word[0].isupper() for word in words),
        sum(
            any(prev.isupper() and curr.isupper() for prev, curr in pairwise(word))
            for word in words
        ),
        sum(not any(map(str.isalpha, word)) for word in words),
        sum(any(map(str.isnumeric, word)) for word in words),
        sum(
            not all(char.isalnum() or char in ".,;:?'\"()-" for char in word)
            for word in words
        ),
        sum(word[-1] in ",;:" for word in words),
        sum(word[-1] in ".!?" and word[-2:-1].isalpha() for word in words),
        len(words) - len(set(words)),
        sum(prev == curr for prev, curr in bigrams),
        len(bigrams) - len(set(bigrams)),
    ]
    sizes = [
        len(words),
        sum(map(len, words)) / max(1, len(words)),
        len(words) / max(1, len(lines)),
    ]
    ratios = [
        *np.divide(counts, len(words) + 10),
        (len(lines) - len(set(lines))) / (len(lines) + 10),
    ]
    return [*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))]


def test_query_matches_reference_end_to_end(spark, sample, sample_texts):
    features = {
        doc_id: reference_text_statistics(text) for doc_id, text in sample_texts.items()
    }
    labels = rows(
        queries.read_corpus_table(spark, sample.folder, "labels"), "doc_id", "quality"
    )
    train_labels = [
        (doc_id, label)
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 5
    ]
    features_by_class = [
        np.array(
            [features[doc_id] for doc_id, label in train_labels if label == class_label]
        )
        for class_label in (0, 1)
    ]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
    ) / len(train_labels)

    def log_joint(samples: np.ndarray) -> np.ndarray:
        covariance = 0.9 * (
            0.9 * np.cov(samples.T, bias=True) + 0.1 * pooled_cov
        ) + 0.1 * np.diag(np.diag(pooled_cov).clip(1e-3))
        centered = list(features.values()) - samples.mean(axis=0)
        sq_distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            np.log(len(samples) + 1)
            - (sq_distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    log_negative, log_positive = map(log_joint, features_by_class)
    scores = [
        score
        for _, score in rows(
            queries.document_quality(spark, sample.folder), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        np.exp(log_positive - np.logaddexp(log_negative, log_positive)), abs=1e-6
    )


def test_predicts_held_out_labels_without_leakage(spark, sample, sample_docs, tmp_path):
    scored_rows = rows(queries.document_quality(spark, sample.folder))
    labels_df = queries.read_corpus_table(spark, sample.folder, "labels")
    true_labels = dict(rows(labels_df, "doc_id", "quality"))
    assert len(scored_rows) == sample_docs.count()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scored_rows
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored_rows
            if held_out and true_labels.get(doc_id) == label
        ]
        assert np.mean(np.equal(predictions, label)) >= 0.9

    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, held_out, *_ in scored_rows if held_out]
    )
    flipped_df = labels_df.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    sample_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(queries.document_quality(spark, str(tmp_path)), scored_rows)


def test_edge_case_rows(odd_docs, table, with_clashes):
    valid_labels = [(6, 1), (8, 1), (10, 1), (4, 0), (7, 0)]
    noisy_labels_df = with_clashes(
        table(
            LABELS_SCHEMA,
            [*valid_labels, *valid_labels, (None, 0), (9, None), (5, 7), (404, 0)],
        )
    )
    scored_rows = rows(quality.score_quality(odd_docs, noisy_labels_df))
    assert_rows(
        quality.score_quality(odd_docs, table(LABELS_SCHEMA, valid_labels)), scored_rows
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == pytest.approx(scores[2]) and scores[9] > 0.5 > scores[7]


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(6, 1), (10, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    odd_docs, table, labels, expected
):
    scores_df = quality.score_quality(odd_docs, table(LABELS_SCHEMA, labels)).select(
        "score"
    )
    assert_rows(scores_df, [(expected,)] * len(EDGE_CASE_ROWS))


def test_empty_input(no_docs, table):
    assert rows(quality.score_quality(no_docs, table(LABELS_SCHEMA, [(1, 1)]))) == []
