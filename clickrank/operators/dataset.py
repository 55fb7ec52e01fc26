"""Model input: one vector of selected features per user in the training and scoring sets."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from clickrank.operators.matrix import Matrix
from clickrank.operators.splits import take_first_rows, fit_classes
from clickrank.operators.users import union_train_and_score
from clickrank.operators.vectors import compress_features
from clickrank.sources.workspace import materialise

_MAX_ROWS_PER_PARTITION = 100_000


def training_vectors(train: Matrix, features: Sequence[str]) -> DataFrame:
    """Return ``(id, seq, label, features)`` for the training set."""
    return train.rows.select(
        "id", "seq", "label", train.vector(features).alias("features")
    )


def scoring_vectors(score: Matrix, features: Sequence[str]) -> DataFrame:
    """Return ``(id, features)`` for the scoring set."""
    return score.rows.select("id", score.vector(features).alias("features"))


def repartition_deterministically(
    df: DataFrame, row_count: int, concurrent_fits: bool = False
) -> DataFrame:
    """Materialise about ``row_count`` rows with a partitioning and sort order that depend only on their ids.

    MLlib seeds its sampling per partition, so this makes fitting reproducible. Every partition costs a task in every
    iteration, so small inputs get few partitions, and fewer still if ``concurrent_fits`` is set.
    """
    num_partitions = max(
        1,
        math.ceil(row_count / _MAX_ROWS_PER_PARTITION),
        0 if concurrent_fits else math.isqrt(row_count) // 32,
    )
    return materialise(df.repartition(num_partitions, "id").sortWithinPartitions("id"))


class Dataset:
    """The training and scoring sets for a model. Each is computed lazily and cached."""

    def __init__(self, train: DataFrame, score: DataFrame, features: Sequence[str]):
        self._train = compress_features(train, len(features))
        self._score = compress_features(score, len(features))
        self.features = list(features)

    @cached_property
    def class_sizes(self) -> dict[str, int]:
        return fit_classes(self._train)

    @property
    def classes(self) -> list[str]:
        return list(self.class_sizes)

    @property
    def training_users(self) -> int:
        return sum(self.class_sizes.values())

    @cached_property
    def train(self) -> DataFrame:
        """The training set as ``(id, seq, label, features)``, ready for fitting."""
        return repartition_deterministically(self._train, self.training_users)

    @cached_property
    def score(self) -> DataFrame:
        """The scoring set as ``(id, features)``."""
        return materialise(self._score)

    def both_sides(self) -> DataFrame:
        """Union both sets with a ``side`` column, for single-pass processing without materialisation."""
        return union_train_and_score(self._train, self._score)

    def first_train(self, n: int | None) -> DataFrame:
        """Return the first ``n`` rows of ``train`` in file order, or all rows if ``n`` is None."""
        return (
            self.train
            if n is None
            else materialise(take_first_rows(self.train, n).drop("position"))
        )
