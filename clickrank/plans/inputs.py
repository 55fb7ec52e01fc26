"""Build model input directly from the input tables, for jobs that do not need the stored wide tables."""

from dataclasses import dataclass

from pyspark.sql.functions import col

from clickrank.concurrency import run_concurrently
from clickrank.operators.dataset import Dataset
from clickrank.operators.features import training_and_scoring_rows
from clickrank.operators.manifest import Manifest, profile_manifest
from clickrank.operators.matrix import SparseMatrix
from clickrank.operators.selection import candidate_features, select_k_best
from clickrank.plans.stages import PREPARE, StagedPipeline
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace, materialise


@dataclass(frozen=True)
class AllFeatures:
    """Training and scoring feature matrices before feature selection."""

    train: SparseMatrix
    score: SparseMatrix

    @property
    def candidates(self) -> Manifest:
        return candidate_features(self.train.manifest, self.score.manifest)


def build_all_features(tables: Tables, workspace: Workspace) -> AllFeatures:
    """Join both user tables to the activity summary, read from the workspace if present or computed from the log."""
    train_users = tables["train_users"]
    test_users = tables["test_users"]
    (activity, event_features), train_profile, score_profile = run_concurrently(
        tables.spark,
        StagedPipeline(tables, workspace).activity_to_join,
        lambda: profile_manifest(train_users),
        lambda: profile_manifest(test_users),
    )
    features_df = materialise(
        training_and_scoring_rows(train_users, test_users, activity)
    )
    return AllFeatures(
        SparseMatrix(
            features_df.filter(col("side") == "train").drop("side"),
            train_profile + event_features,
        ),
        SparseMatrix(
            features_df.filter(col("side") == "score").select("id", "cells"),
            score_profile + event_features,
        ),
    )


def get_model_input(tables: Tables, workspace: Workspace) -> Dataset:
    """Return the selected training and scoring features, computing them unless already stored in the workspace."""
    pipeline = StagedPipeline(tables, workspace)
    if PREPARE in pipeline.finished():
        return pipeline.dataset()
    features = build_all_features(tables, workspace)
    selected_names = [
        selected.feature
        for selected in select_k_best(features.train, features.candidates)
    ]
    train = features.train.sparse_vectors(selected_names, "id", "seq", "label")
    return Dataset(
        train, features.score.sparse_vectors(selected_names, "id"), selected_names
    )
