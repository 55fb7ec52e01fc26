"""Feature selection by the chi-squared statistic of each feature's per-class sums.

For a feature with total T, a class with a fraction s of the users has the expected sum E = s * T. The score is the
sum over classes of (observed - E)^2 / E. MLlib's ``ChiSqSelector`` is a different test, which treats every
distinct value as a category, and it ranks count features differently.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
)

from clickrank.functions.values import array_literal
from clickrank.operators.consolidate import top_k_per_group
from clickrank.operators.manifest import Manifest
from clickrank.operators.matrix import Matrix
from clickrank.settings import (
    EXCLUDED_FEATURES,
    NUM_FOLDS,
    NUM_SELECTED_FEATURES,
    MIN_VARIANCE,
)


class SelectedFeature(NamedTuple):
    feature: str
    position: int
    score_rank: int
    score: float | None


def candidate_features(
    train: Manifest, score: Manifest, exclude: Collection[str] = EXCLUDED_FEATURES
) -> Manifest:
    """Return the features present in both manifests, minus ``exclude``, in training order."""
    return train.shared_with(score).without(exclude)


def chi2(train: Matrix, features: Manifest) -> DataFrame:
    """Compute ``(position, feature, total, score)`` for each of ``features`` from rows with a ``label``.

    The score is null for a feature that is all zero or has a negative or infinite value.
    """
    single_fold = {"fold": lit(0)}
    sums = _class_sums(train).withColumns(single_fold)
    sizes = _class_sizes(train).withColumns(single_fold)
    return _chi2_scores(sums, sizes, features, folds=1).drop("fold")


def select_k_best(
    train: Matrix, candidates: Manifest, k: int = NUM_SELECTED_FEATURES
) -> list[SelectedFeature]:
    """Return the ``k`` highest-scoring candidates in their original order."""
    top_k = chi2(train, candidates).orderBy(*_score_sort_order()).limit(k).collect()
    by_position = sorted(
        enumerate(top_k, start=1), key=lambda ranked: ranked[1].position
    )
    return [
        SelectedFeature(row.feature, position, rank, row.score)
        for position, (rank, row) in enumerate(by_position)
    ]


def select_k_best_by_fold(
    train: Matrix,
    candidates: Manifest,
    k: int = NUM_SELECTED_FEATURES,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return ``(fold, position, feature, score)`` for the top ``k`` candidates with each ``fold`` held out.

    Rows are aggregated once by fold and class; each fold then combines the partial sums of the other folds.
    """
    other_folds = _explode_other_folds(folds)
    sums = (
        _class_sums(train, "fold")
        .withColumn("fold", other_folds)
        .groupBy("fold", "label", "feature")
        .agg(
            F.sum("observed").alias("observed"),
            bool_and("is_usable").alias("is_usable"),
        )
    )
    sizes = (
        _class_sizes(train, "fold")
        .withColumn("fold", other_folds)
        .groupBy("fold", "label")
        .agg(F.sum("users").alias("users"))
    )
    top_k = top_k_per_group(
        _chi2_scores(sums, sizes, candidates, folds), ["fold"], _score_sort_order(), k
    )
    return top_k.select("fold", "position", "feature", "score")


def select_by_variance_per_fold(
    train: Matrix,
    candidates: Manifest,
    min_variance: float = MIN_VARIANCE,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return ``(fold, position, feature)`` for candidates whose population variance, computed with each ``fold`` held
    out and rounded to six decimals, exceeds ``min_variance``. Labels are not used."""
    value = col("value").cast("double")
    sums = (
        train.cells("fold")
        .groupBy("fold", "feature")
        .agg(F.sum(value).alias("sum"), F.sum(value**2).alias("squares"))
    )
    sizes = (
        train.rows.groupBy("fold")
        .count()
        .withColumn("fold", _explode_other_folds(folds))
    )
    variance = F.sum("squares") / col("users") - (F.sum("sum") / col("users")) ** 2
    selected = (
        sums.withColumn("fold", _explode_other_folds(folds))
        .join(sizes.groupBy("fold").agg(F.sum("count").alias("users")), "fold")
        .groupBy("fold", "feature", "users")
        .agg(F.round(variance, 6).alias("variance"))
        .filter(col("variance") > min_variance)
    )
    return selected.join(candidates.to_frame(selected.sparkSession), "feature").select(
        "fold", "position", "feature"
    )


def _explode_other_folds(folds: int) -> Column:
    return explode(array_remove(array_literal(range(folds), "int"), col("fold")))


def _score_sort_order() -> list[Column]:
    """Sort by score, rounded to six decimals so summation order cannot affect ranks; ties go to the later feature."""
    return [F.round("score", 6).desc_nulls_last(), col("position").desc()]


def _class_sums(train: Matrix, *group_cols: str) -> DataFrame:
    is_usable = (col("value") >= 0) & (col("value") < float("inf"))
    return (
        train.cells(*group_cols, "label")
        .groupBy(*group_cols, "label", "feature")
        .agg(F.sum("value").alias("observed"), bool_and(is_usable).alias("is_usable"))
    )


def _class_sizes(train: Matrix, *group_cols: str) -> DataFrame:
    return train.rows.groupBy(*group_cols, "label").agg(count("*").alias("users"))


def _chi2_scores(
    sums: DataFrame, sizes: DataFrame, features: Manifest, folds: int
) -> DataFrame:
    """Compute chi-squared scores from aggregates with at most one row per fold, class and feature."""
    sizes = sizes.withColumn(
        "all_users", F.sum("users").over(Window.partitionBy("fold"))
    )
    expected = col("total") * (col("users") / col("all_users"))
    residual = col("observed") - expected
    # A class in which the feature never occurs has no row here; its term equals its expected value.
    absent_class_terms = F.max("total") * (
        (F.max("all_users") - F.sum("users")) / F.max("all_users")
    )
    score = F.sum(try_divide(residual, expected) * residual) + absent_class_terms
    scored = (
        sums.join(sizes, ["fold", "label"])
        .withColumn(
            "total", F.sum("observed").over(Window.partitionBy("fold", "feature"))
        )
        .groupBy("fold", "feature")
        .agg(
            F.max("total").alias("total"),
            when(bool_and("is_usable"), score).alias("score"),
        )
    )
    fold_features = features.to_frame(sums.sparkSession).withColumn(
        "fold", explode(array_literal(range(folds), "int"))
    )
    return fold_features.join(scored, ["fold", "feature"], "left").select(
        "fold",
        "position",
        "feature",
        coalesce("total", lit(0.0)).alias("total"),
        "score",
    )
