"""User populations for training and scoring, and features derived from user profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from clickrank.functions.dates import DATE_PARTS, calendar_date, date_parts, packed_date
from clickrank.operators.consolidate import union_by_name
from clickrank.operators.events import drop_anonymous_events
from clickrank.settings import LABEL_COLUMN

# Maps each date feature prefix to its source column and the parser for that column's format.
_DATE_SOURCES = {
    "account_created": ("date_account_created", calendar_date),
    "first_active": ("timestamp_first_active", packed_date),
}
DATE_FEATURES = tuple(
    f"{prefix}_{part}" for prefix in _DATE_SOURCES for part in DATE_PARTS
)


def labelled(train_users: DataFrame) -> DataFrame:
    """Return the labelled users with the destination column renamed to ``label``."""
    return train_users.withColumnRenamed(LABEL_COLUMN, "label")


def true_labels(train_users: DataFrame) -> DataFrame:
    """Return ``(id, label)`` for every labelled user."""
    return labelled(train_users).select("id", "label")


def active_user_ids(log: DataFrame) -> DataFrame:
    """Return the ``id`` of each user with events, deduplicated so that bot traffic cannot skew joins."""
    return drop_anonymous_events(log).select(col("user_id").alias("id")).distinct()


def training_users(train_users: DataFrame, log: DataFrame) -> DataFrame:
    """Return the labelled users that have events; models are trained only on these."""
    return labelled(train_users).join(active_user_ids(log), "id", "left_semi")


def scoring_users(test_users: DataFrame) -> DataFrame:
    """Deduplicate the users to be scored. Rows with the same id are duplicates, so any one can be kept."""
    return test_users.dropDuplicates(["id"])


def union_train_and_score(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Union both tables by column name, tagging each row with its ``side``. Missing columns are filled with null."""
    return union_by_name(
        [
            train_df.withColumn("side", lit("train")),
            score_df.withColumn("side", lit("score")),
        ]
    )


def both_sides(train_users: DataFrame, test_users: DataFrame) -> DataFrame:
    """Union all labelled users (side ``train``) with the deduplicated scoring users (side ``score``)."""
    return union_train_and_score(labelled(train_users), scoring_users(test_users))


def date_features() -> dict[str, Column]:
    """Return the six date feature expressions by name; unparseable dates yield nulls."""
    features = {}
    for prefix, (column, parse) in _DATE_SOURCES.items():
        features |= date_parts(parse(col(column)), prefix)
    return features


def invalid_dates() -> Column:
    """Count a user's dates that are non-null but cannot be parsed."""
    flags = (
        col(column).isNotNull() & parse(col(column)).isNull()
        for column, parse in _DATE_SOURCES.values()
    )
    return sum(flag.cast("int") for flag in flags)
