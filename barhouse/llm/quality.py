"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

Regularisation follows Friedman, "Regularized Discriminant Analysis" (1989). Spark aggregates
per-class moments of the text statistics over all labelled rows, and only those sums are collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_prepend,
    col,
    crc32,
    flatten,
    posexplode,
    struct,
    transform,
)

from barhouse.llm.tables import unwrap_rows, wrap_rows
from barhouse.llm.text_statistics import (
    STATISTICS,
    compute_batch_statistics,
    text_statistics,
)
from barhouse.llm.texts import Texts, map_texts

# Prevents a feature that was constant in training from dominating the score when it varies.
MIN_VARIANCE = 1e-4
# Acceptance threshold (inclusive). Dropping a good document costs more than keeping a poor one.
MIN_SCORE = 0.3
N_FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 20% test split. False for a null id."""
    return (crc32(doc_id.cast("string").cast("binary")) % N_FOLDS).eqNullSafe(0)


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: log prior, mean and Cholesky factor of the covariance."""

    log_prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each feature vector, up to a shared constant."""
        whitened = np.linalg.solve(self.factor, (features - self.mean).T)
        mahalanobis = np.square(whitened).sum(axis=0)
        return self.log_prior - np.log(self.factor.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """A fitted binary classifier with one Gaussian per label: `poor` (0) and `good` (1)."""

    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature vector."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.9,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit the classifier on all documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Each class's covariance is shrunk towards the pooled covariance by `pooling` (more so for small
    classes), then towards its own diagonal by `shrinkage`. Features come from the text only.

    Other labels and null ids are ignored. Labels are deduplicated, but documents are not. If either
    class is missing, every text's score is the smoothed fraction of positive examples.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage lie between 0 and 1")
    valid_labels = labels.select(
        "doc_id", col("quality").try_cast("double").alias("quality")
    )
    valid_labels = valid_labels.where(col("quality").isin(0, 1)).distinct()
    features = documents.select("doc_id", text_statistics(col("text")).alias("point"))
    moments = _compute_moments(features.join(valid_labels, "doc_id"))

    counts = moments[:, 0, 0]
    n_features = len(STATISTICS)
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return Discriminant(
            *(
                Gaussian(prior, np.zeros(n_features), np.eye(n_features))
                for prior in log_priors
            )
        )
    means = moments[:, 0, 1:] / counts[:, None]
    scatters = moments[:, 1:, 1:] - np.einsum("c,ci,cj->cij", counts, means, means)
    pooled_cov = scatters.sum(axis=0) / counts.sum()
    gaussians = []
    for log_prior, count, mean, scatter in zip(log_priors, counts, means, scatters):
        class_cov = (scatter + n_features * pooled_cov) / (count + n_features)
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * blended_cov.diagonal() + MIN_VARIANCE
        )
        gaussians.append(Gaussian(log_prior, mean, np.linalg.cholesky(covariance)))
    return Discriminant(*gaussians)


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of the feature vectors per class, after prepending a 1 to each."""
    augmented = examples.select("quality", array_prepend("point", 1.0).alias("point"))
    products = transform("point", lambda a: transform("point", lambda b: a * b))
    cells = augmented.select(
        "quality", posexplode(flatten(products)).alias("cell", "product")
    )
    dim = len(STATISTICS) + 1
    moments = np.zeros((2, dim * dim))
    for quality, cell, total in (
        cells.groupBy("quality", "cell").sum("product").collect()
    ):
        moments[int(quality), cell] = total
    return moments.reshape(2, dim, dim)


def score_quality(documents: DataFrame, model: Discriminant) -> DataFrame:
    """Add `score`, the predicted probability (0 to 1) that the full text has quality label 1.

    A null text is treated as empty. Rows are scored independently and duplicates are kept. An
    existing `score` column is replaced and other columns are preserved. No shuffle occurs.
    """

    def score_batches(batches: Iterator[Texts]) -> Iterator[pa.Array]:
        return (
            pa.array(model.probability(compute_batch_statistics(texts)))
            for texts in batches
        )

    score = map_texts(col("row.text"), score_batches, "double")
    return unwrap_rows(wrap_rows(documents), struct(score.alias("score")))
