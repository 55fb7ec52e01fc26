"""Jobs that evaluate rankings with NDCG."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from clickrank.functions.gains import baseline_gain, discounted_gain
from clickrank.functions.values import array_literal
from clickrank.operators.metrics import judged_guesses, user_gains
from clickrank.operators.ranking import rank_scores
from clickrank.operators.users import active_user_ids, true_labels
from clickrank.settings import BASELINE_RANKING, TOP_K
from clickrank.sources.tables import Tables

_GROUP_KEYS = ["submission"]


def ndcg_per_user(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the rank of the true destination and the NDCG for each submission and labelled user."""
    return user_gains(
        _load_evaluated_predictions(spark, data_dir, k).filter(_has_label()),
        _GROUP_KEYS,
    )


def evaluate_rankings(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Compute each submission's mean NDCG over labelled users and count its unknown ids."""
    return (
        user_gains(_load_evaluated_predictions(spark, data_dir, k), _GROUP_KEYS)
        .groupBy("submission")
        .agg(
            count_if(_has_label()).alias("users"),
            count_if(~_has_label()).alias("unknown_ids"),
            count("hit_rank").alias("hits"),
            avg(when(_has_label(), col("ndcg"))).alias("ndcg"),
        )
    )


def ndcg_by_cutoff(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Compute each submission's NDCG and hit rate at every cutoff from 1 to ``k``."""
    by_hit_rank = (
        ndcg_per_user(spark, data_dir, k)
        .groupBy("submission", "hit_rank")
        .agg(count("*").alias("users"))
    )
    hits = when(col("hit_rank") <= col("k"), col("users")).otherwise(0)
    return (
        by_hit_rank.withColumn("k", explode(array_literal(range(1, k + 1), "int")))
        .groupBy("submission", "k")
        .agg(
            F.sum("users").alias("users"),
            (F.sum(hits * discounted_gain(col("hit_rank"))) / F.sum("users")).alias(
                "ndcg"
            ),
            (F.sum(hits) / F.sum("users")).alias("hit_rate"),
        )
    )


def ndcg_by_destination(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Compute NDCG, top-1 hits and the most common top-1 misclassification per submission and true destination."""
    is_correct = col("country") == col("label")
    is_top1 = col("rank") == 1
    # Users have one row per predicted country. Flag one row per user so that every metric reduces to a sum.
    is_first_user_row = (
        row_number().over(Window.partitionBy("id", "submission").orderBy("country"))
        == 1
    )
    by_prediction = (
        _load_evaluated_predictions(spark, data_dir, k)
        .filter(_has_label())
        .withColumn("stands_for_user", is_first_user_row)
        .groupBy("submission", "label", "country")
        .agg(
            count_if("stands_for_user").alias("users"),
            count_if(is_top1).alias("firsts"),
            F.sum(discounted_gain(when(is_correct, col("rank")))).alias("gain"),
        )
    )
    error_sort_key = when(
        ~is_correct & (col("firsts") > 0), struct(-col("firsts"), "country")
    )
    return by_prediction.groupBy("submission", "label").agg(
        F.sum("users").alias("users"),
        F.sum(when(is_correct, col("firsts")).otherwise(0)).alias("first_hits"),
        (F.sum("gain") / F.sum("users")).alias("ndcg"),
        F.min(error_sort_key)["country"].alias("mistaken_for"),
    )


def baseline_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the constant baseline's NDCG and accuracy for labelled users: overall, with events and without."""
    tables = Tables(spark, data_dir)
    active_users = active_user_ids(tables["session_log"]).withColumn(
        "is_active", lit(True)
    )
    has_events = col("is_active").isNotNull()
    users = true_labels(tables["train_users"]).join(active_users, "id", "left")

    def aggregate_population(name: str, condition: Column) -> Column:
        top1_hit = (col("label") == BASELINE_RANKING[0]).cast("double")
        return struct(
            lit(name).alias("population"),
            count_if(condition).alias("users"),
            avg(when(condition, baseline_gain(col("label")))).alias("ndcg"),
            avg(when(condition, top1_hit)).alias("accuracy"),
        )

    populations = {
        "all": lit(True),
        "with_events": has_events,
        "without_events": ~has_events,
    }
    metrics = array(
        *(
            aggregate_population(name, condition)
            for name, condition in populations.items()
        )
    )
    return users.agg(metrics.alias("rows")).select(inline("rows"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank external models by the NDCG of their class scores, alongside the baseline NDCG for the same users."""
    tables = Tables(spark, data_dir)
    ranking = rank_scores(tables["outside_scores"], ["model", "id"]).join(
        true_labels(tables["train_users"]), "id"
    )
    model_metrics = (
        user_gains(ranking, ["model"])
        .groupBy("model")
        .agg(
            count("*").alias("users"),
            avg("ndcg").alias("ndcg"),
            (count_if(col("hit_rank") == 1) / count("*")).alias("accuracy"),
            avg(baseline_gain(col("label"))).alias("baseline_ndcg"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per model.
    model_rank = row_number().over(Window.orderBy(F.round("ndcg", 6).desc(), "model"))
    return model_metrics.select(
        "model", model_rank.alias("place"), "users", "ndcg", "accuracy", "baseline_ndcg"
    )


def _load_evaluated_predictions(
    spark: SparkSession, data_dir: str, k: int
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return judged_guesses(
        tables["submitted_guesses"], true_labels(tables["train_users"]), _GROUP_KEYS, k
    )


def _has_label() -> Column:
    return col("label").isNotNull()
