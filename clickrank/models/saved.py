"""Persistence for a fitted classifier and the feature and class names needed for inference."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickrank.models.base import MllibClassifier, rank_users
from clickrank.models.logistic import Regression
from clickrank.operators.bounded import create_local_df
from clickrank.operators.dataset import Dataset
from clickrank.operators.features import scoring_rows
from clickrank.operators.ranking import explode_predictions, explode_probabilities
from clickrank.operators.vectors import map_to_sparse_features
from clickrank.sources.workspace import Workspace

_MODEL_CARD_SCHEMA = (
    "features array<string>, classes array<string>, seen array<struct<label:string,users:bigint>>, "
    "weights array<array<double>>, pipeline string"
)


@dataclass(frozen=True)
class NamedModel:
    """A classifier and its ordered feature names."""

    classifier: Regression | MllibClassifier
    features: Sequence[str]

    @staticmethod
    def exists(workspace: Workspace, name: str = "model") -> bool:
        return workspace.table(name).exists()

    @classmethod
    def load(cls, workspace: Workspace, name: str = "model") -> "NamedModel":
        card = workspace.table(name).read().first()
        if card.pipeline is None:
            return cls(
                Regression(np.array(card.weights), dict(card.seen), card.classes),
                card.features,
            )
        pipeline = PipelineModel.load(workspace.path(card.pipeline))
        return cls(
            MllibClassifier(pipeline, dict(card.seen), card.classes), card.features
        )

    def save(self, workspace: Workspace, name: str = "model") -> None:
        """Save the model with a model card that holds either its weights or its pipeline path.

        The card is written last, so an interrupted save leaves the previous model intact.
        """
        model = self.classifier
        weights = None
        pipeline_path = None
        if isinstance(model, Regression):
            weights = model.weights.tolist()
        else:
            pipeline_path = f"{name}/pipeline-{uuid.uuid4().hex[:8]}"
            model.pipeline.save(workspace.path(pipeline_path))
        card = (
            list(self.features),
            list(model.classes),
            list(model.seen.items()),
            weights,
            pipeline_path,
        )
        workspace.table(name).replace(
            create_local_df(workspace.spark, [card], _MODEL_CARD_SCHEMA)
        )

    def probabilities(self, dataset: Dataset) -> DataFrame:
        """Return ``(id, country, prob)`` for the scoring set. The dataset's features must match the model's."""
        if dataset.features != list(self.features):
            raise ValueError("the model was fitted on other features")
        return explode_probabilities(
            self.classifier.predict(dataset.score), self.classifier.classes
        )

    def guess(self, users: DataFrame, activity: DataFrame) -> DataFrame:
        """Predict ``(id, guesses)`` from raw user rows. Each user is ranked independently."""
        vector = map_to_sparse_features(col("cells"), self.features).alias("features")
        return rank_users(
            self.classifier, scoring_rows(users, activity).select("id", vector)
        )

    def rank(self, users: DataFrame, activity: DataFrame) -> DataFrame:
        """Return the predictions of :meth:`guess` in long format: ``(id, rank, country, prob)``."""
        return explode_predictions(self.guess(users, activity))
