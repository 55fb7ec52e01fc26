"""Summary statistics for large logs, with shuffle size and memory use independent of the number of users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from clickrank.functions.values import array_literal

# 2^14 HyperLogLog registers give a standard error under 1%.
_REGISTER_BITS = 14
# A quantile's rank error is at most the group size divided by this number.
_QUANTILE_ACCURACY = 1000
_HASH_BUCKETS = 1 << 14


def estimate_distinct_counts(
    df: DataFrame, group_col: str, distinct_col: str
) -> DataFrame:
    """Return ``(group_col, events, users)``: each group's exact row count and approximate distinct count."""
    # The sketch ignores empty strings, so hash the values first.
    sketch = hll_sketch_agg(xxhash64(distinct_col), _REGISTER_BITS)
    return df.groupBy(group_col).agg(
        F.count("*").alias("events"), hll_sketch_estimate(sketch).alias("users")
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's approximate percentiles as ``(group_col, percent, count, value_col)``."""
    quantiles = percentile_approx(
        value_col, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    grouped = df.groupBy(group_col).agg(
        F.count("*").alias("count"), quantiles.alias(value_col)
    )
    pairs = arrays_zip(array_literal(percents, "int").alias("percent"), value_col)
    return grouped.select(group_col, "count", inline(pairs)).select(
        group_col, "percent", "count", value_col
    )


def histogram_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    percents: Sequence[int],
) -> DataFrame:
    """Compute quantiles of weighted integers, with the same output columns as :func:`estimate_quantiles`.

    For low-cardinality values, a histogram is exact and smaller than a sketch.
    """
    window = Window.partitionBy(group_col)
    return (
        df.groupBy(group_col, value_col)
        .agg(F.sum(weight_col).alias(weight_col))
        .withColumns(
            {
                "count": F.sum(weight_col).over(window),
                "reached": F.sum(weight_col).over(window.orderBy(value_col)),
            }
        )
        .withColumn("percent", explode(array_literal(percents, "int")))
        .filter(col("reached") * 100 >= col("count") * col("percent"))
        .groupBy(group_col, "percent", "count")
        .agg(F.min(value_col).alias(value_col))
    )


def find_heavy_hitters(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return ``(key, events, total_events)`` for keys that account for at least ``1 / k`` of all rows.

    The first pass counts rows in a fixed number of hash buckets. Only a heavy bucket can contain a heavy key, so the
    second pass counts only keys in those buckets (Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    bucket = pmod(F.hash(key), lit(_HASH_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    total = sum(bucket_counts.values())
    candidates = df.filter(
        bucket.isin(
            [
                bucket_id
                for bucket_id, count in bucket_counts.items()
                if count * k >= total
            ]
        )
    )
    return (
        candidates.groupBy(key)
        .agg(F.count("*").alias("events"))
        .filter(col("events") * k >= total)
        .withColumn("total_events", lit(total).cast("bigint"))
    )
