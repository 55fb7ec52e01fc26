"""Jobs that build and store the feature tables and the model input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickrank.operators.bounded import create_local_df
from clickrank.operators.matrix import explode_vector
from clickrank.operators.users import union_train_and_score
from clickrank.plans.stages import PREPARE, SCORE, STAGES, TRAIN, StagedPipeline
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace


def features_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one feature row per labelled user with events, and return the table's non-zero cells."""
    pipeline = _build_pipeline(spark, data_dir, work_dir)
    pipeline.run([TRAIN])
    return pipeline.matrix(TRAIN).cells("id", "label")


def features_score(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one feature row per scoring user, with or without events, and return the table's non-zero cells.

    The ``sessions`` cell is always included so that every user appears in the output.
    """
    pipeline = _build_pipeline(spark, data_dir, work_dir)
    pipeline.run([SCORE])
    return pipeline.matrix(SCORE).cells("id", always=["sessions"])


def feature_table_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the user ids in each stored feature table. Only the id column is read back."""
    pipeline = _build_pipeline(spark, data_dir, work_dir)
    pipeline.run([TRAIN, SCORE])
    return union_train_and_score(
        pipeline.rows(TRAIN).select("id"), pipeline.rows(SCORE).select("id")
    ).select("side", "id")


def prepare_dataset(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Align the stored feature tables, select the best features and write one vector per user.

    Returns the vectors' non-zero cells. The first cell is always included so that every user appears in the output.
    """
    pipeline = _build_pipeline(spark, data_dir, work_dir)
    pipeline.run()
    names = pipeline.manifest(PREPARE).names
    return explode_vector(
        pipeline.rows(PREPARE),
        ["side", "id", "label"],
        col("features"),
        names,
        always=names[:1],
    )


def resume_after_stop(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Interrupt the pipeline during its second stage, resume it, and summarise each stage's stored output."""
    interrupted = _build_pipeline(spark, data_dir, work_dir)
    interrupted.run(stop_in=SCORE)
    resumed = _build_pipeline(spark, data_dir, interrupted.workspace.root)
    resumed.run()
    runs = resumed.finished()
    report = [
        (stage, runs[stage], resumed.rows(stage).count(), len(resumed.manifest(stage)))
        for stage in STAGES
    ]
    return create_local_df(
        spark, report, "stage string, built_in_run int, users bigint, features int"
    )


def _build_pipeline(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> StagedPipeline:
    return StagedPipeline(Tables(spark, data_dir), Workspace(spark, work_dir))
