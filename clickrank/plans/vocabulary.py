"""Jobs for inspecting how user profiles are encoded: date parts, categorical levels, feature names and classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, when

from clickrank.operators.activity import fit_actions
from clickrank.operators.bounded import create_local_df
from clickrank.operators.encoding import Levels, unpivot_attributes, indicator_name
from clickrank.operators.events import recode_events
from clickrank.operators.manifest import event_manifest, profile_manifest
from clickrank.operators.splits import fit_classes
from clickrank.operators.users import (
    both_sides,
    date_features,
    invalid_dates,
    scoring_users,
    union_train_and_score,
    training_users,
)
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace, materialise


def user_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day, month and year of each user's sign-up and first activity, and count unparseable dates."""
    tables = Tables(spark, data_dir)
    date_columns = (column.alias(name) for name, column in date_features().items())
    users = both_sides(tables["train_users"], tables["test_users"])
    return users.select(
        "side", "id", *date_columns, invalid_dates().alias("invalid_dates")
    )


def feature_manifest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save the ordered list of training features, and return the saved manifest."""
    tables = Tables(spark, data_dir)
    actions = fit_actions(
        recode_events(tables["session_log"], tables["action_aliases"])
    )
    manifest = profile_manifest(tables["train_users"]) + event_manifest(actions)
    return manifest.save(Workspace(spark, work_dir).table("feature_manifest")).drop(
        "column"
    )


def encode_with_training_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scoring users with the training levels, returning each value's indicator or the reason it has none."""
    tables = Tables(spark, data_dir)
    return Levels.fit(tables["train_users"]).encode(scoring_users(tables["test_users"]))


def align_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which indicators are shared by the separately encoded user tables and which appear in only one."""
    tables = Tables(spark, data_dir)
    values = union_train_and_score(
        unpivot_attributes(tables["train_users"]),
        unpivot_attributes(scoring_users(tables["test_users"])),
    )
    sides = ("train", "score")
    counts = materialise(
        values.dropna(subset="level")
        .groupBy("attribute", "level")
        .agg(*(count_if(col("side") == side).alias(f"{side}_ids") for side in sides))
    )
    # One row per categorical column.
    reference_levels = counts.groupBy("attribute").agg(
        *(
            F.min(when(col(f"{side}_ids") > 0, col("level"))).alias(f"{side}_first")
            for side in sides
        )
    )
    in_train, in_score = (
        (col(f"{side}_ids") > 0) & (col("level") > col(f"{side}_first"))
        for side in sides
    )
    status = (
        when(in_train & in_score, "both")
        .when(in_train, "train_only")
        .when(in_score, "score_only")
    )
    feature = indicator_name(col("attribute"), col("level"))
    return (
        counts.join(broadcast(reference_levels), "attribute")
        .select(
            feature.alias("feature"), status.alias("status"), "train_ids", "score_ids"
        )
        .dropna(subset="status")
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training class with its index in the probability arrays and its frequency."""
    tables = Tables(spark, data_dir)
    class_counts = fit_classes(
        training_users(tables["train_users"], tables["session_log"])
    )
    total = sum(class_counts.values())
    rows = [
        (country, index, count, count / total)
        for index, (country, count) in enumerate(class_counts.items())
    ]
    return create_local_df(
        spark, rows, "country string, label_no int, users bigint, share double"
    )
