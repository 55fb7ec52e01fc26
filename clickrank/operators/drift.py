"""Feature drift between the training and scoring sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from clickrank.operators.bounded import lookup_join
from clickrank.operators.manifest import Manifest
from clickrank.operators.matrix import Matrix
from clickrank.operators.slicing import with_exclusive_prefix_sum
from clickrank.operators.users import union_train_and_score
from clickrank.sources.workspace import materialise

_SIDES = ("train", "score")


def drift(train: Matrix, score: Matrix, manifest: Manifest) -> DataFrame:
    """Return ``(feature, drift, outside_users)`` for each feature in ``manifest``.

    ``drift`` is the exact Kolmogorov-Smirnov distance between the two sets, and ``outside_users`` counts scoring users
    whose value is outside the training range. Both metrics are null if either set is empty.
    """
    feature_names = manifest.to_frame(train.rows.sparkSession).select("feature")
    user_counts = {"train": train.rows.count(), "score": score.rows.count()}
    if not all(user_counts.values()):
        return feature_names.withColumns(
            {"drift": lit(None).cast("double"), "outside_users": lit(None).cast("long")}
        )
    counts = _value_counts(
        union_train_and_score(train.cells(), score.cells()), feature_names, user_counts
    )

    # Scale both proportions to a common denominator so that their cumulative difference is exact.
    scaled_diff = (
        col("train").cast("decimal(19)") * user_counts["score"]
        - col("score").cast("decimal(19)") * user_counts["train"]
    )
    train_values = counts.filter(col("train") > 0)
    train_ranges = train_values.groupBy("feature").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    out_of_range_count = when(
        col("value").between(col("low"), col("high")), 0
    ).otherwise(col("score"))
    cdf_diffs = lookup_join(
        with_exclusive_prefix_sum(counts, "feature", ["value"], scaled_diff, "lead"),
        train_ranges,
        "feature",
    )
    return cdf_diffs.groupBy("feature").agg(
        (
            F.max(F.abs("lead")) / float(user_counts["train"] * user_counts["score"])
        ).alias("drift"),
        F.sum(out_of_range_count).alias("outside_users"),
    )


def _value_counts(
    cells: DataFrame, feature_names: DataFrame, user_counts: dict[str, int]
) -> DataFrame:
    """Count each set's users per feature value, as ``(feature, value, train, score)``. Absent features have value 0."""
    grouped = cells.filter(col("value") != 0).groupBy(
        "feature", col("value").cast("double").alias("value")
    )
    nonzero_counts = materialise(
        grouped.agg(*(count_if(col("side") == side).alias(side) for side in _SIDES))
    )
    totals = feature_names.join(
        nonzero_counts.groupBy("feature").sum(*_SIDES).toDF("feature", *_SIDES),
        "feature",
        "left",
    ).fillna(0)
    zero_counts = totals.select(
        "feature", lit(0.0), *(user_counts[side] - col(side) for side in _SIDES)
    )
    return materialise(
        lookup_join(nonzero_counts, feature_names, "feature").union(zero_counts)
    )
