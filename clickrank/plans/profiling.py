"""Jobs that profile the input data before feature engineering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    median,
    when,
)

from clickrank.operators.consolidate import top_k_per_group, union_by_name
from clickrank.operators.events import (
    action_counts,
    recode_events,
    drop_anonymous_events,
)
from clickrank.operators.sketches import (
    estimate_quantiles,
    estimate_distinct_counts,
    find_heavy_hitters,
    histogram_quantiles,
)
from clickrank.operators.users import true_labels
from clickrank.operators.visits import visit_lengths, visit_stats
from clickrank.sources.tables import Tables

GAP_PERCENTILES = (50, 75, 90, 99)
VISIT_PERCENTILES = (50, 90, 99)


def user_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with counts of the users and events that the feature tables will include or drop.

    The three tables are aggregated by id in a single shuffle, with no join.
    """
    tables = Tables(spark, data_dir)
    id_columns = {"train_users": "id", "test_users": "id", "session_log": "user_id"}
    ids = union_by_name(
        tables[name].select(col(column).alias("id"), lit(1).alias(name))
        for name, column in id_columns.items()
    )
    counts_by_id = ids.groupBy("id").agg(
        *(count(name).alias(name) for name in id_columns)
    )
    train_count, test_count, event_count = (col(name) for name in id_columns)
    is_unknown = col("id").isNotNull() & (train_count == 0) & (test_count == 0)
    return counts_by_id.agg(
        F.sum(train_count).alias("train_rows"),
        F.sum(test_count).alias("test_rows"),
        F.sum(event_count).alias("log_rows"),
        count_if(test_count > 0).alias("test_ids"),
        count_if(test_count > 1).alias("repeated_test_ids"),
        count_if((train_count > 0) & (event_count > 0)).alias("train_with_events"),
        count_if((test_count > 0) & (event_count > 0)).alias("test_with_events"),
        count_if((train_count > 0) & (test_count > 0)).alias("ids_in_both"),
        F.sum(when(col("id").isNull(), event_count)).alias("null_user_rows"),
        count_if(is_unknown).alias("unknown_users"),
        F.sum(when(is_unknown, event_count)).alias("unknown_user_rows"),
    ).fillna(0)


def destination_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise browsing activity by destination, to check whether the clickstream has predictive signal."""
    tables = Tables(spark, data_dir)
    session_log = tables["session_log"]
    labels = _labels_by_user(tables)
    activity_stats = (
        visit_stats(session_log)
        .join(labels, "user_id")
        .groupBy("label")
        .agg(
            count("*").alias("users"),
            F.sum("events").alias("events"),
            avg("sessions").alias("mean_sessions"),
            # An exact median stores a count per distinct value. Cardinality is low here: small multiples of 0.5.
            median(coalesce("median_pages_per_visit", lit(0.0))).alias("median_pages"),
        )
    )
    user_actions = action_counts(
        recode_events(session_log, tables["action_aliases"])
    ).join(labels, "user_id")
    top_actions = top_k_per_group(
        user_actions.groupBy("label", "action").count(),
        ["label"],
        [desc("count"), "action"],
    )
    return activity_stats.join(
        top_actions.select("label", col("action").alias("top_action")), "label"
    )


def approx_action_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per action, which indicates how sparse its feature will be."""
    tables = Tables(spark, data_dir)
    return estimate_distinct_counts(
        recode_events(tables["session_log"], tables["action_aliases"]),
        "action",
        "user_id",
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``secs_elapsed`` quantiles per action, to check the inactivity threshold that separates visits."""
    tables = Tables(spark, data_dir)
    events = recode_events(
        tables["session_log"].dropna(subset="secs_elapsed"), tables["action_aliases"]
    )
    return estimate_quantiles(events, "action", "secs_elapsed", GAP_PERCENTILES).toDF(
        "action", "percent", "gaps", "secs"
    )


def approx_visit_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of pages per closed visit for each destination."""
    tables = Tables(spark, data_dir)
    lengths = visit_lengths(tables["session_log"]).join(
        _labels_by_user(tables), "user_id"
    )
    return histogram_quantiles(
        lengths, "label", "pages", "visits", VISIT_PERCENTILES
    ).withColumnRenamed("count", "visits")


def approx_heavy_users(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find bots and other users with at least ``1 / one_in`` of all events, who skew feature scores and scaling."""
    return find_heavy_hitters(
        drop_anonymous_events(Tables(spark, data_dir)["session_log"]), "user_id", one_in
    )


def _labels_by_user(tables: Tables) -> DataFrame:
    return true_labels(tables["train_users"]).withColumnRenamed("id", "user_id")
