"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over a few transformed text features. Fitting aggregates all labelled rows into
sums and cross-products in one pass, and scoring is a single narrow transformation.
"""

import itertools
import math
import operator
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from clickrank.llm.texts import map_text
from clickrank.operators.bounded import fits_broadcast

THRESHOLD = 0.3
POOLING = 0.5
SHRINKAGE = 0.1

_PUNCTUATION = ".,;:?"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _PUNCTUATION + "'\"()-"
)
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in group for byte in range(256)]
        for group in (string.ascii_uppercase, _SYMBOLS, _PUNCTUATION)
    ],
    np.int64,
)
# Smooth the ratios with this pseudocount of plain words, so one unusual word cannot dominate a short text.
_PRIOR_WORDS = 4
_CHARACTERS_PER_WORD = 6


def extract_text_features(text: str) -> list[float]:
    """Return the classifier's features, using log counts and square roots of ratios to stabilise variance."""
    words = text.split()
    line_count = text.count("\n") + 1
    word_count = len(words) + _PRIOR_WORDS
    char_count = len(text) + _PRIOR_WORDS * _CHARACTERS_PER_WORD
    uppercase, symbols, punctuation = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text.encode(), np.uint8), minlength=256
    )
    return [
        math.log(word_count),
        math.log(char_count / word_count),
        math.log(word_count / line_count),
        math.log(len(set(words)) + _PRIOR_WORDS) / math.log(word_count),
        math.sqrt(sum(map(operator.eq, words, words[1:])) / word_count),
        math.sqrt(uppercase / char_count),
        math.sqrt(symbols / char_count),
        math.sqrt(punctuation / word_count),
    ]


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by its class prior. ``whitener`` is the precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), math.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> float:
        whitened = self.whitener @ (features - self.mean)
        return self.log_weight - whitened @ whitened / 2


@dataclass(frozen=True)
class QualityModel:
    bad: ClassDensity
    good: ClassDensity

    def probability(self, text: str) -> float:
        features = np.array(extract_text_features(text))
        return math.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, based only on the full text. Null is treated as empty text."""
        return map_text(self.probability, "double", text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit the model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the diagonal matrix of
    overall variances by ``shrinkage``, which must be positive. Labels are deduplicated but documents are not, and a
    document with both labels counts in both classes. Null ids, null labels and other columns are ignored. If either
    class is missing, every text is scored with the smoothed prior of label 1, which is 0.5 when there are no labels.
    """
    moments = _class_moments(docs, labels)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    num_features = moments.shape[1] - 1
    if not counts.all():
        return QualityModel(
            *(
                ClassDensity.of(np.zeros(num_features), np.eye(num_features), prior)
                for prior in priors
            )
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    target = np.diag(
        np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-6)
    )
    shrunk = [
        (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled) + shrinkage * target
        for cov in covariances
    ]
    return QualityModel(*map(ClassDensity.of, means, shrunk, priors))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column with a quality score between 0 and 1.

    Rows are scored independently, so identical texts get the same score, as do null and empty texts. Empty input
    produces empty output.
    """
    return docs.withColumn("score", model.score(col("text")))


def keep_good(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``threshold``, leaving their columns unchanged."""
    return docs.filter(model.score(col("text")) >= threshold)


def _class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products of ``(1, *features)`` for each label."""
    labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )
    if fits_broadcast(labels):
        labels = broadcast(labels)
        docs = docs.join(labels, "doc_id", "left_semi")
    # Extract features before the join to avoid shuffling text when the labels are too large to broadcast.
    features = map_text(
        lambda text: [1.0, *extract_text_features(text)], "array<double>", col("text")
    )
    labelled_df = docs.select("doc_id", features.alias("x")).join(labels, "doc_id")
    dim = len(extract_text_features("")) + 1
    index_pairs = list(itertools.combinations_with_replacement(range(dim), 2))
    sums_df = labelled_df.groupBy("quality").agg(
        *(F.sum(col("x")[i] * col("x")[j]) for i, j in index_pairs)
    )
    moments = np.zeros((2, dim, dim))
    for label, *totals in sums_df.collect():
        for (i, j), total in zip(index_pairs, totals):
            moments[label, i, j] = moments[label, j, i] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
