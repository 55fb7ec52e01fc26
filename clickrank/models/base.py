"""The common classifier interface and its MLlib adapter.

A classifier is fitted on rows of ``(id, label, features)``, where ``features`` is a vector or an array. Its
``predict`` replaces ``features`` with ``probability``, an array with one value for each of its ``classes``.
Rows passed to ``predict`` must be uniquely identified by their non-feature columns.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, map_from_arrays

from clickrank.functions.values import array_literal, dense_values
from clickrank.operators.ranking import rank_probabilities
from clickrank.operators.scaling import Scaler
from clickrank.operators.splits import fit_classes
from clickrank.operators.vectors import feature_vector
from clickrank.settings import TOP_K
from clickrank.sources.workspace import materialise

# The columns that the MLlib estimators read and write.
VECTOR = "_vector"
TARGET = "_target"
ESTIMATE = "_estimate"
ESTIMATOR_COLUMNS = {"labelCol": TARGET, "probabilityCol": ESTIMATE}


class Classifier(Protocol):
    classes: Sequence[str]

    def predict(self, df: DataFrame) -> DataFrame: ...


def rank_users(model: Classifier, df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Replace ``features`` with ``guesses``, the model's top ``k`` predicted classes."""
    return rank_probabilities(model.predict(df), model.classes, k)


@dataclass(frozen=True)
class Standardised:
    """Wraps a classifier that needs standardised features with a scaler fitted on the training data."""

    scaler: Scaler
    model: Classifier

    @classmethod
    def fit(
        cls, fit_model: Callable[..., Classifier], df: DataFrame, classes: Sequence[str]
    ) -> "Standardised":
        scaler = Scaler.fit(df)
        return cls(scaler, fit_model(materialise(scaler.apply(df)), classes))

    @property
    def classes(self) -> Sequence[str]:
        return self.model.classes

    def predict(self, df: DataFrame) -> DataFrame:
        return self.model.predict(self.scaler.apply(df))


@dataclass(frozen=True)
class MllibClassifier:
    """A fitted MLlib pipeline. ``seen`` maps training classes to their row counts; unseen classes get probability 0.

    With fewer than two training classes, the pipeline is empty. An empty pipeline predicts the class priors.
    """

    pipeline: PipelineModel
    seen: Mapping[str, int]
    classes: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        classes: Sequence[str],
        fit_stages: Callable[[DataFrame, int], list[Transformer]],
    ) -> "MllibClassifier":
        """Index the labels, add the MLlib input columns and call ``fit_stages`` with the result and its row count."""
        class_counts = fit_classes(df)
        if len(class_counts) < 2:
            return cls(PipelineModel([]), class_counts, classes)
        label_index = (
            array_position(array_literal(class_counts, "string"), col("label")) - 1
        ).cast("double")
        target = label_index.alias(
            TARGET,
            metadata={"ml_attr": {"type": "nominal", "num_vals": len(class_counts)}},
        )
        train_df = df.select("*", target, feature_vector(df).alias(VECTOR))
        return cls(
            PipelineModel(fit_stages(train_df, sum(class_counts.values()))),
            class_counts,
            classes,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = self.pipeline.transform(df.withColumn(VECTOR, feature_vector(df)))
        if self.pipeline.stages:
            probability = vector_to_array(col(ESTIMATE))
        else:
            probability = array_literal(
                (count / sum(self.seen.values()) for count in self.seen.values()),
                "double",
            )
        if list(self.seen) != list(self.classes):
            probability = dense_values(
                map_from_arrays(array_literal(self.seen, "string"), probability),
                self.classes,
            )
        return scored_df.select(
            *df.drop("features").columns, probability.alias("probability")
        )
