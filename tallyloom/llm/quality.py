"""A document quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) on text statistics.

Texts are read once and only their statistics are shuffled. Fitting uses every labelled row and collects one moment
matrix per class to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.kernels.arrays import from_matrix, to_matrix
from tallyloom.llm import text_statistics
from tallyloom.llm.relational import skew_safe_join
from tallyloom.storage.scratch import checkpoint

POOLING = 0.1
SHRINKAGE = 0.1

_DIMENSIONS = len(text_statistics.FEATURE_NAMES)

# Variance floor that keeps the covariance matrices invertible when a feature is constant.
_MIN_VARIANCE = 1e-3


class Gaussian(NamedTuple):
    """A class-conditional Gaussian. ``whitener`` is the covariance's inverse Cholesky factor, computed at fit time."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant shared by all classes."""
        sq_mahalanobis = np.square((points - self.mean) @ self.whitener.T).sum(axis=1)
        return np.log(np.diag(self.whitener)).sum() - sq_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of good versus poor, and the (poor, good) Gaussians if both classes had training examples."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(points), self.prior_log_odds)
        if self.classes:
            poor, good = self.classes
            log_odds += good.log_density(points) - poor.log_density(points)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column | str) -> Column:
        """Return the probability that a document is good, given its ``text_features``."""

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(to_matrix(vectors, _DIMENSIONS)))

        return predict_probability(features)


def text_features(text: Column | str) -> Column:
    """Compute a feature vector of transformed full-text statistics. Null is treated as empty and yields all zeros."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return from_matrix(text_statistics.compute_text_statistics(texts))

    return extract_features(text)


def fit_quality_model(
    examples: DataFrame, pooling: float = POOLING, shrinkage: float = SHRINKAGE
) -> QualityModel:
    """Fit the model on rows of ``features`` and ``label``. Labels other than 1 (good) and 0 (poor) are ignored.

    Each class covariance is shrunk toward the pooled covariance by ``pooling``, then toward the pooled diagonal by
    ``shrinkage``. If either class has no examples, every document's score is the smoothed fraction of good examples.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    partial_moments = examples.select(
        "features", F.col("label").cast("double")
    ).mapInArrow(_compute_moments, "cell long, sum double")
    moments = np.zeros((2, 1 + _DIMENSIONS, 1 + _DIMENSIONS))
    for flat_index, total in partial_moments.groupBy("cell").sum("sum").collect():
        moments.flat[flat_index] = total
    class_counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all():
        return QualityModel(prior_log_odds, None)

    means = moments[:, 0, 1:] / class_counts[:, None]
    class_covs = (
        moments[:, 1:, 1:] / class_counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.average(class_covs, axis=0, weights=class_counts)
    diagonal_cov = np.diag(np.maximum(np.diag(pooled_cov), _MIN_VARIANCE))
    covariances = (1 - shrinkage) * (
        (1 - pooling) * class_covs + pooling * pooled_cov
    ) + shrinkage * diagonal_cov
    return QualityModel(prior_log_odds, tuple(map(Gaussian.of, means, covariances)))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> DataFrame:
    """Fit a model on the labelled documents and return ``doc_id`` and ``score`` for every row of ``docs``.

    Scores depend only on the text; null and empty texts are scored too. Duplicate documents are each scored, and
    duplicate labels count once. Labels with a null ID or value are ignored, as are extra columns.
    Texts are not truncated, identical texts get identical scores, and empty input returns no rows.
    """
    features_df = checkpoint(
        docs.select(
            F.col(id_column).alias("doc_id"),
            text_features(text_column).alias("features"),
        )
    )
    valid_labels = (
        labels.select(id_column, label_column)
        .toDF("doc_id", "label")
        .dropna()
        .distinct()
    )
    model = fit_quality_model(
        skew_safe_join(features_df, valid_labels, ["doc_id"]), pooling, shrinkage
    )
    return features_df.select("doc_id", model.score("features").alias("score"))


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate per-class sums of pairwise feature products, with a constant 1 prepended as the first feature."""
    moments = np.zeros((2, 1 + _DIMENSIONS, 1 + _DIMENSIONS))
    for batch in batches:
        points = np.column_stack(
            [np.ones(len(batch)), to_matrix(batch["features"], _DIMENSIONS)]
        )
        for label in (0, 1):
            class_points = points[np.asarray(batch["label"]) == label]
            moments[label] += class_points.T @ class_points
    nonzero_indices = np.flatnonzero(moments)
    yield pa.record_batch(
        {"cell": nonzero_indices, "sum": moments.flat[nonzero_indices]}
    )
