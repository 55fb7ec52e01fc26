"""Jobs that score, select and scale features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, posexplode

from clickrank.functions.values import array_literal
from clickrank.operators.bounded import create_local_df
from clickrank.operators.drift import drift
from clickrank.operators.features import training_rows
from clickrank.operators.manifest import profile_manifest
from clickrank.operators.matrix import SparseMatrix
from clickrank.operators.scaling import Scaler, feature_moments, standardise
from clickrank.operators.selection import chi2, select_k_best, select_k_best_by_fold
from clickrank.operators.splits import with_folds
from clickrank.plans.inputs import build_all_features, get_model_input
from clickrank.plans.stages import StagedPipeline
from clickrank.settings import NUM_SELECTED_FEATURES
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace, materialise


def chi2_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each training feature's total and its chi-squared score against the destination."""
    tables = Tables(spark, data_dir)
    activity, event_features = StagedPipeline(
        tables, Workspace(spark, work_dir)
    ).activity_to_join()
    manifest = profile_manifest(tables["train_users"]) + event_features
    train = SparseMatrix(
        materialise(training_rows(tables["train_users"], activity)), manifest
    )
    return chi2(train, manifest).drop("position")


def selected_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = NUM_SELECTED_FEATURES,
) -> DataFrame:
    """Write and return the top ``k`` features, with their feature vector positions and scores."""
    workspace = Workspace(spark, work_dir)
    features = build_all_features(Tables(spark, data_dir), workspace)
    selected = select_k_best(features.train, features.candidates, k)
    selected_df = create_local_df(
        spark, selected, "feature string, position int, score_rank int, score double"
    )
    return workspace.table("selected_features").replace(selected_df.coalesce(1))


def selection_by_fold(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = NUM_SELECTED_FEATURES,
) -> DataFrame:
    """Select features with each fold held out in turn, and count the folds in which each feature is selected."""
    features = build_all_features(Tables(spark, data_dir), Workspace(spark, work_dir))
    cv_train = SparseMatrix(
        materialise(with_folds(features.train.rows)), features.train.manifest
    )
    fold_count = count("*").over(Window.partitionBy("feature")).cast("int")
    return (
        select_k_best_by_fold(cv_train, features.candidates, k)
        .drop("position")
        .withColumn("folds_kept", fold_count)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure each candidate feature's drift between the training and scoring sets, and flag the selected features.

    Holdout metrics are a poor estimate of performance on the scoring set if the selected features have drifted.
    """
    features = build_all_features(Tables(spark, data_dir), Workspace(spark, work_dir))
    selected_names = [
        selected.feature
        for selected in select_k_best(features.train, features.candidates)
    ]
    drift_df = drift(features.train, features.score, features.candidates)
    return drift_df.select(
        "feature",
        col("feature").isin(selected_names).alias("selected"),
        "drift",
        "outside_users",
    )


def scaler_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each selected feature's mean and population standard deviation in the training and scoring sets."""
    dataset = get_model_input(Tables(spark, data_dir), Workspace(spark, work_dir))
    feature_name = array_literal(dataset.features, "string")[col("position")]
    moments = feature_moments(dataset.both_sides(), "side")
    return moments.select(
        "side", feature_name.alias("feature"), "users", "mean", "deviation"
    )


def standardize_scoring_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Standardise the selected scoring features using the scoring set's own statistics."""
    return _all_cells(
        standardise(
            get_model_input(Tables(spark, data_dir), Workspace(spark, work_dir)).score
        )
    )


def standardize_with_training_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Standardise the selected scoring features using training statistics, so values do not depend on the batch."""
    dataset = get_model_input(Tables(spark, data_dir), Workspace(spark, work_dir))
    return _all_cells(Scaler.fit(dataset.train).apply(dataset.score))


def _all_cells(df: DataFrame) -> DataFrame:
    return df.select("id", posexplode("features").alias("position", "value"))
