"""Assembly of one feature row per user from profile and activity data."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    map_concat,
    transform_keys,
)

from clickrank.functions.values import nan_to_null
from clickrank.operators.manifest import ACTION_PREFIX, VISIT_FEATURES
from clickrank.operators.users import both_sides, date_features, labelled
from clickrank.settings import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def training_rows(train_users: DataFrame, activity: DataFrame) -> DataFrame:
    """Return ``(id, seq, label, cells)`` for labelled users who have activity."""
    return _with_activity(labelled(train_users), activity, "inner").select(
        "id", "seq", "label", _cells()
    )


def scoring_rows(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Return ``(id, cells)`` for every row of ``users``. Event features are 0 for users without activity."""
    return _with_activity(users, activity, "left").select("id", _cells())


def training_and_scoring_rows(
    train_users: DataFrame, test_users: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the training and scoring rows as ``(side, id, seq, label, cells)`` in one pass over ``activity``."""
    joined = _with_activity(both_sides(train_users, test_users), activity, "left")
    filtered = joined.filter((col("side") == "score") | col("events").isNotNull())
    return filtered.select("side", "id", "seq", "label", _cells())


def _with_activity(users: DataFrame, activity: DataFrame, how: str) -> DataFrame:
    """Sort-merge join users to their activity. Both sides have one row per user.

    Activity is far larger in memory than on disk, so it is never broadcast.
    """
    return users.join(
        activity.withColumnRenamed("user_id", "id").hint("merge"), "id", how
    )


def _cells() -> Column:
    """Build a user's map of feature name to value, omitting indicators and action counts that are 0.

    No fitted state is needed: every categorical value gets an indicator. A manifest later selects the features to
    use, which drops first levels, unseen levels and unseen actions. A null categorical value produces the bare
    column name, which no manifest lists.
    """
    numeric_features = {
        name: nan_to_null(col(name).cast("double"))
        for name in (*NUMERIC_COLUMNS, *VISIT_FEATURES)
    }
    entries = [
        (lit(name), coalesce(value, lit(0.0)))
        for name, value in (numeric_features | date_features()).items()
    ]
    entries += [
        (concat_ws("_", lit(name), col(name)), lit(1.0)) for name in CATEGORICAL_COLUMNS
    ]
    actions = transform_keys(
        "actions", lambda action, _: concat(lit(ACTION_PREFIX), action)
    )
    return map_concat(
        create_map(*chain(*entries)), coalesce(actions, create_map())
    ).alias("cells")
