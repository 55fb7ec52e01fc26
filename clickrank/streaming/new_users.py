"""Streaming jobs over new user sign-ups.

The vocabulary and the model are saved before a stream first starts and never change afterwards. The stored
activity is refreshed on restart if the log has changed, so that later users' features include all their events.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickrank.models.saved import NamedModel
from clickrank.operators.bounded import broadcast_if_small
from clickrank.operators.features import scoring_rows
from clickrank.operators.manifest import Manifest, profile_manifest
from clickrank.operators.matrix import SparseMatrix, WideMatrix
from clickrank.operators.users import scoring_users
from clickrank.plans.inputs import get_model_input
from clickrank.plans.scoring import fit_serving_model
from clickrank.plans.stages import StagedPipeline
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace, materialise
from clickrank.streaming.runner import run_foreach_batch, stream_table


def stream_score_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a feature row for each new user using the training vocabulary, and return the non-zero cells."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    activity, event_features = _load_activity(tables, workspace)
    manifest_table = workspace.table("new_user_features_manifest")
    if not manifest_table.exists():
        (profile_manifest(tables["train_users"]) + event_features).save(manifest_table)
    users = stream_table(tables, "test_users", workspace)
    return append_features(
        users, activity, Manifest.load(manifest_table), workspace
    ).cells("id", always=["sessions"])


def stream_rank_new_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank destinations once for each new user, using a regression model saved before the stream starts."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    activity, _ = _load_activity(tables, workspace)
    if not NamedModel.exists(workspace):
        fit_serving_model(get_model_input(tables, workspace)).save(workspace)
    users = stream_table(tables, "test_users", workspace)
    return append_rankings(users, activity, NamedModel.load(workspace), workspace)


def append_features(
    users: DataFrame, activity: DataFrame, manifest: Manifest, workspace: Workspace
) -> WideMatrix:
    """Process all available users in the stream and return their feature table."""

    def build_features(new_users: DataFrame, user_activity: DataFrame) -> DataFrame:
        return (
            SparseMatrix(scoring_rows(new_users, user_activity), manifest).widen().rows
        )

    return WideMatrix(
        _append_new_users(
            users, activity, build_features, workspace, "new_user_features"
        ),
        manifest,
    )


def append_rankings(
    users: DataFrame, activity: DataFrame, model: NamedModel, workspace: Workspace
) -> DataFrame:
    """Process all available users in the stream and return their rankings."""
    return _append_new_users(
        users, activity, model.rank, workspace, "new_user_rankings"
    )


def _load_activity(tables: Tables, workspace: Workspace) -> tuple[DataFrame, Manifest]:
    pipeline = StagedPipeline(tables, workspace)
    pipeline.run(stages=())
    return pipeline.activity()


def _append_new_users(
    users: DataFrame,
    activity: DataFrame,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    workspace: Workspace,
    table_name: str,
) -> DataFrame:
    """Append ``transform(new_users, user_activity)`` for users who are not yet in the table.

    Users are deduplicated against the target table, so reprocessing a micro-batch is idempotent.
    """
    table = workspace.table(table_name)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_users = materialise(scoring_users(batch_df))
        if table.exists():
            existing_ids = (
                table.read()
                .select("id")
                .join(broadcast_if_small(new_users.select("id")), "id", "left_semi")
            )
            new_users = materialise(new_users.join(existing_ids, "id", "left_anti"))
        new_ids = broadcast_if_small(new_users.select(col("id").alias("user_id")))
        table.append(
            transform(new_users, activity.join(new_ids, "user_id", "left_semi"))
        )

    run_foreach_batch(users, process_batch, workspace, table_name)
    return table.read()
