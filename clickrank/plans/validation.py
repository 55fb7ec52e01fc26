"""Jobs that split the labelled users for training and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from clickrank.operators.splits import take_first_rows, is_holdout, with_folds
from clickrank.operators.users import labelled, training_users, true_labels
from clickrank.settings import TRAINING_ROW_LIMIT, NUM_FOLDS, HOLDOUT_FRACTION, SEED
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import materialise


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each labelled user to ``fit`` or ``holdout`` using a reproducible random split."""
    side = when(is_holdout(share, seed), "holdout").otherwise("fit")
    return true_labels(Tables(spark, data_dir)["train_users"]).withColumn("side", side)


def stratified_folds(
    spark: SparkSession, data_dir: str, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign each labelled user to a cross-validation fold in file order, preserving class proportions."""
    return with_folds(
        labelled(Tables(spark, data_dir)["train_users"]), num_folds
    ).select("id", "label", "fold")


def first_training_rows(
    spark: SparkSession, data_dir: str, n: int = TRAINING_ROW_LIMIT
) -> DataFrame:
    """Return the first ``n`` training users in file order, for a quick trial of an expensive model."""
    tables = Tables(spark, data_dir)
    users = materialise(
        training_users(tables["train_users"], tables["session_log"]).select(
            "id", "seq", "label"
        )
    )
    return take_first_rows(users, n).select("id", "position", "label")
