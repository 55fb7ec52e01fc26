"""Top-k ranking of each user's destinations by predicted probability.

Rankings have two formats. List format has one row per user, with ``guesses``, an array of ``(country, prob)`` in rank
order. Long format has one row per prediction, with a 1-based ``rank``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from clickrank.functions.gains import top_classes
from clickrank.functions.values import array_literal, dense_values
from clickrank.operators.bounded import lookup_join
from clickrank.operators.consolidate import top_k_per_group, collect_map
from clickrank.operators.splits import fit_classes
from clickrank.settings import BASELINE_RANKING, TOP_K


def rank_probabilities(
    scored: DataFrame, classes: Sequence[str], k: int = TOP_K
) -> DataFrame:
    """Convert a ``probability`` array to the top ``k`` classes in list format, without a shuffle."""
    return scored.withColumn(
        "guesses", top_classes(col("probability"), classes, k)
    ).drop("probability")


def explode_probabilities(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Explode a ``probability`` array to one ``(id, country, prob)`` row per class."""
    class_probs = arrays_zip(
        array_literal(classes, "string").alias("country"),
        col("probability").alias("prob"),
    )
    return scored.select("id", inline(class_probs))


def explode_predictions(predictions: DataFrame) -> DataFrame:
    """Convert predictions from list format to long format, repeating the other columns on each row."""
    other_cols = [name for name in predictions.columns if name != "guesses"]
    exploded = predictions.select(
        *other_cols, posexplode("guesses").alias("place", "guess")
    )
    return exploded.select(*other_cols, (col("place") + 1).alias("rank"), "guess.*")


def collect_predictions(ranking: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Convert the long-format output of :func:`rank_scores`, which has at most ``k`` rows per group, to list format."""
    return ranking.groupBy(*group_cols).agg(
        sort_array(collect_list(struct("rank", "country", "prob"))).alias("guesses")
    )


def rank_scores(
    scores: DataFrame, group_cols: Sequence[str], k: int = TOP_K
) -> DataFrame:
    """Rank ``(*group_cols, country, prob)`` rows and return the top ``k`` per group in long format.

    Rows with a null country or a null or NaN ``prob`` are dropped, and duplicate countries keep their highest ``prob``.
    Ties are broken by country in ascending order.
    """
    max_scores = (
        scores.dropna(subset=["country", "prob"])
        .groupBy(*group_cols, "country")
        .agg(F.max("prob").alias("prob"))
    )
    return top_k_per_group(max_scores, group_cols, [desc("prob"), "country"], k).select(
        *group_cols, "rank", "country", "prob"
    )


def constant_ranking(
    users: DataFrame, ranking: Sequence[str] = BASELINE_RANKING
) -> DataFrame:
    """Assign the same country ranking to every distinct ``id``, in list format."""
    predictions = array_literal(
        ({"country": country} for country in ranking), "struct<country:string>"
    )
    return users.select("id").distinct().withColumn("guesses", predictions)


def rank_by_segment_frequency(
    train_users: DataFrame,
    users: DataFrame,
    segment_cols: Sequence[str],
    k: int = TOP_K,
) -> DataFrame:
    """Rank labels by their frequency among ``train_users`` in the same segment, returning ``(id, guesses, peers)``.

    Segment matching is null-safe. Users in an unseen segment fall back to the label counts of all training users.
    """
    class_sizes = fit_classes(train_users)
    classes = list(class_sizes)
    segment_key = struct(*segment_cols).alias("segment")
    label_counts = collect_map("label", "count")
    segments = (
        train_users.groupBy(segment_key, "label")
        .count()
        .groupBy("segment")
        .agg(label_counts.alias("counts"))
    )
    segment_counts = segments.select(
        "segment", dense_values(col("counts"), classes).alias("votes")
    )
    global_counts = array_literal(class_sizes.values(), "bigint")
    scored = (
        lookup_join(users.select("id", segment_key), segment_counts, "segment", "left")
        .select("id", coalesce("votes", global_counts).alias("votes"))
        .withColumn(
            "peers",
            aggregate(
                "votes", lit(0).cast("bigint"), lambda total, count: total + count
            ),
        )
        .select(
            "id",
            "peers",
            transform("votes", lambda count: count / col("peers")).alias("probability"),
        )
    )
    return rank_probabilities(scored, classes, k)
