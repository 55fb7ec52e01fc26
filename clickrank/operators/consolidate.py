"""Unions, deduplication, key uniqueness checks and merging of partial feature rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    row_number,
    struct,
)


class RowCountError(ValueError):
    """Raised when a table does not have exactly one row per expected key."""


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_rows(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """Deduplicate on ``columns``, keeping each group's minimum ``order`` value and its row count as ``copies``."""
    grouped = df.groupBy(*columns).agg(
        F.min(order).alias(order), count("*").alias("copies")
    )
    return grouped.select(order, *columns, "copies")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int = 1
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, copies)`` for keys that have more than one row."""
    return df.groupBy(key).agg(count("*").alias("copies")).filter(col("copies") > 1)


def rows_with_duplicate_key(df: DataFrame, key: str) -> DataFrame:
    """Return the rows that share a key with another row and therefore need merging."""
    return df.join(find_duplicate_keys(df, key), key, "left_semi")


def rows_with_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs only once."""
    return df.join(find_duplicate_keys(df, key), key, "left_anti")


def repartition_and_group(aggregated: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group pre-aggregated rows so they can be collected into maps.

    Map-side aggregation would not reduce the shuffle, and would build and serialise a list for nearly every row.
    """
    return aggregated.repartition(*keys).groupBy(*keys)


def collect_map(key: Column | str, value: Column | str) -> Column:
    """Aggregate a group's rows into a map. Keys must be unique within the group and of bounded cardinality."""
    return map_from_entries(collect_list(struct(key, value)))


def merge_partial_counts(partials: DataFrame, key: str) -> DataFrame:
    """Sum ``(key, cells)`` rows by key and feature name, returning ``(key, cells, partials)``.

    Only counts can be merged this way, not medians. The ``partials`` column is the maximum number of input rows for
    any one feature, so it equals the key's row count if some feature is always present.
    """
    totals = (
        partials.select(key, explode("cells").alias("feature", "value"))
        .groupBy(key, "feature")
        .agg(F.sum("value").alias("value"), count("*").alias("partials"))
    )
    feature_map = collect_map("feature", "value")
    return repartition_and_group(totals, key).agg(
        feature_map.alias("cells"), F.max("partials").alias("partials")
    )


def require_one_row_per_key(df: DataFrame, expected_keys: DataFrame, key: str) -> None:
    """Raise ``RowCountError`` unless ``df`` has exactly one row per expected key and no other rows."""
    key_counts = (
        df.select(key, lit(1).alias("rows"), lit(0).alias("expected"))
        .unionByName(
            expected_keys.select(key, lit(0).alias("rows"), lit(1).alias("expected"))
        )
        .groupBy(key)
        .agg(F.sum("rows").alias("rows"), F.max("expected").alias("expected"))
    )
    mismatch = key_counts.filter(col("rows") != col("expected")).first()
    if mismatch:
        raise RowCountError(
            f"{key} {mismatch[key]!r} has {mismatch.rows} rows instead of {mismatch.expected}"
        )
