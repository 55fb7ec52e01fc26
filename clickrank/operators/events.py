"""Cleaning and aggregation of clickstream events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, when

from clickrank.functions.gaps import minutes
from clickrank.operators.bounded import (
    exceeds_parallelism,
    create_local_df,
    lookup_join,
    repartition_by_row_count,
    required_task_count,
)
from clickrank.operators.slicing import SlicePlan
from clickrank.settings import ACTION_GROUPS, MISSING_ACTION


def default_aliases(spark: SparkSession) -> DataFrame:
    """Return the built-in recode table as ``(action, canonical)``."""
    pairs = [
        (action, canonical)
        for canonical, actions in ACTION_GROUPS.items()
        for action in actions
    ]
    return create_local_df(spark, pairs, "action string, canonical string")


def drop_anonymous_events(log: DataFrame) -> DataFrame:
    """Drop events with a null ``user_id``."""
    return log.filter(col("user_id").isNotNull())


def get_latest_batch_id(log: DataFrame) -> int:
    """Return the highest ``batch_no`` in the log, or 0 if the log is empty."""
    return log.agg(F.max("batch_no")).first()[0] or 0


def recode_events(
    log: DataFrame, aliases: DataFrame, missing_action: str = MISSING_ACTION
) -> DataFrame:
    """Drop anonymous events, cast each action to a string and map it to its canonical name.

    An action is replaced at most once, so aliases do not chain. A null action becomes ``missing_action``.
    """
    events = drop_anonymous_events(log).withColumn(
        "action", col("action").cast("string")
    )
    joined = lookup_join(
        events, aliases.select("action", "canonical"), "action", "left"
    )
    return joined.withColumn(
        "action", coalesce("canonical", "action", lit(missing_action))
    ).select(*log.columns)


def cleaned_events(log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Apply :func:`recode_events` and convert ``secs_elapsed`` to ``mins_elapsed``."""
    events = recode_events(log, aliases).withColumn(
        "secs_elapsed", minutes(col("secs_elapsed"))
    )
    return events.withColumnRenamed("secs_elapsed", "mins_elapsed")


def action_counts(events: DataFrame, slice_plan: SlicePlan | None = None) -> DataFrame:
    """``(user_id, action, events)``. Each task counts its own events first, so a robot sends one row per action.

    Given its ``slicing`` by user, a large log takes more tasks for more events, and a robot is dealt over all of them.
    """
    if slice_plan is None or not exceeds_parallelism(
        events.sparkSession, slice_plan.size
    ):
        return events.groupBy("user_id", "action").agg(count("*").alias("events"))
    salt = when(
        slice_plan.is_split,
        pmod(F.hash(*events.columns), lit(required_task_count(slice_plan.size))),
    )
    salted = repartition_by_row_count(
        events.select("user_id", "action", salt.alias("salt")),
        ["user_id", "salt"],
        slice_plan.size,
    )
    partial_counts = salted.groupBy("user_id", "salt", "action").count().drop("salt")
    return (
        repartition_by_row_count(partial_counts, ["user_id"], slice_plan.size)
        .groupBy("user_id", "action")
        .agg(F.sum("count").alias("events"))
    )
