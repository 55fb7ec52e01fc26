"""Skew-tolerant operations on ordered groups.

A window over ``partitionBy(key)`` sends a whole group to one task, which fails when a bot accounts for a third of
the log. This module range-partitions the few skewed groups into slices, runs windows per slice, and then combines
one small summary per slice. Other groups are not split and avoid this overhead.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    row_number,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from clickrank.functions.values import array_literal
from clickrank.operators.bounded import (
    MAX_BROADCAST_BYTES,
    fits_broadcast,
    repartition_by_row_count,
    required_task_count,
)
from clickrank.settings import SEED

MAX_SLICES = 1 << 16
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicePlan:
    """Slice assignment: ``number`` is non-decreasing in a group's sort order; ``is_split`` flags rows of split groups.

    ``size`` is the total row count multiplied by the row weight.
    """

    number: Column
    is_split: Column
    size: int


def plan_slices(
    df: DataFrame, key: str, order_cols: Sequence[str], row_weight: int = 1
) -> SlicePlan:
    """Choose slice boundaries for the skewed groups of ``df``.

    Boundaries come from a bounded sample, which itself is never collected. They are embedded in the plan as literals,
    so a retried task sees the same slices. They affect only load balancing, not results. The null group is never
    split. ``row_weight`` is the size of a row relative to a narrow row.
    """
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        MAX_SLICES,
        max(
            _SLICES_PER_PARTITION * num_partitions,
            required_task_count(row_count * row_weight),
        ),
    )
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sort_keys = df.select(key, *order_cols).dropna()
    sampled = sort_keys.sample(min(1.0, sample_size / max(row_count, 1)), SEED)
    sample_index = (
        row_number().over(Window.partitionBy(key).orderBy(key, *order_cols)) - 1
    )
    flagged = sampled.withColumn(
        "_is_cut", (sample_index > 0) & (sample_index % _SAMPLES_PER_SLICE == 0)
    )
    bounds = sorted(flagged.filter("_is_cut").drop("_is_cut").collect())
    if not bounds:
        # Use one slice number per group. Spark would drop a constant from the window's keys and shuffle again.
        return SlicePlan(F.hash(key), lit(False), row_count * row_weight)
    bounds_array = from_json(
        lit(json.dumps([bound.asDict() for bound in bounds], default=str)),
        ArrayType(sort_keys.schema),
    )
    is_split = col(key).isin(sorted({bound[0] for bound in bounds}))
    slice_no = _bisect_right(bounds_array, len(bounds), sort_keys.columns)
    return SlicePlan(
        when(is_split, slice_no).otherwise(0), is_split, row_count * row_weight
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    amount: Column,
    output_col: str,
    row_weight: int = 1,
) -> DataFrame:
    """Add ``output_col``, the sum of the integer ``amount`` over the preceding rows of the same group.

    An amount of 1 gives a zero-based row index per group. Rows are shuffled once; a higher ``row_weight`` spreads
    them over more tasks.
    """
    slicing = plan_slices(df, key, order_cols, row_weight)
    sliced = df.withColumns({"_slice": slicing.number, "_amount": amount})

    def sum_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_amount").over(window) - col("_amount")

    # Safe to broadcast at any table size: at most two rows per boundary, and at most about MAX_SLICES boundaries.
    offsets = (
        sliced.filter(slicing.is_split)
        .groupBy(key, "_slice")
        .agg(F.sum("_amount").alias("_amount"))
        .select(key, "_slice", sum_preceding([key], ["_slice"]).alias("_offset"))
    )
    return (
        repartition_by_row_count(sliced, [key, "_slice"], slicing.size)
        .withColumn("_within", sum_preceding([key, "_slice"], order_cols))
        .join(broadcast(offsets), [key, "_slice"], "left")
        .select(
            *df.columns,
            (col("_within") + coalesce("_offset", lit(0))).alias(output_col)
        )
    )


def with_row_index(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a global zero-based row index ordered by ``order_cols``, without a single-task sort."""
    return with_exclusive_prefix_sum(
        df.withColumn("_all", lit(0)), "_all", order_cols, lit(1), output_col
    ).drop("_all")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Semi-join ``df`` with ``keys_df``, a materialised table of distinct ``key`` values.

    If ``keys_df`` fits in a broadcast, ``df`` is not shuffled. Otherwise only non-skewed groups are shuffled; skewed
    groups use a broadcast of just their own keys, of which there is at most one per slice boundary.
    """
    if fits_broadcast(keys_df, max_bytes):
        return df.join(broadcast(keys_df), key, "left_semi")
    is_skewed = plan_slices(df, key, ()).is_split
    skewed_matches = df.filter(is_skewed).join(
        broadcast(keys_df.filter(is_skewed)), key, "left_semi"
    )
    return (
        df.filter(~is_skewed)
        .join(keys_df, key, "left_semi")
        .unionByName(skewed_matches)
    )


def _bisect_right(sorted_bounds: Column, length: int, columns: Sequence[str]) -> Column:
    """Count the structs in a sorted array that are less than or equal to the row's ``columns``, by binary search."""
    steps = array_literal(
        (1 << bit for bit in reversed(range(length.bit_length()))), "int"
    )

    def search(sort_key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            bound = get(sorted_bounds, index + step - 1)
            return when(
                _is_lexicographically_le(bound, sort_key, columns), index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    # Pass the columns in as a lambda variable. If a lambda references them directly, Spark 4.1 can lose the
    # references during filter inference, and the plan fails.
    return transform(array(struct(*columns)), search)[0]


def _is_lexicographically_le(
    left: Column, right: Column, fields: Sequence[str]
) -> Column:
    """Evaluate ``left <= right`` field by field, because Spark's struct comparison is several times slower."""
    field, *rest = fields
    if not rest:
        return left[field] <= right[field]
    return when(
        left[field] == right[field], _is_lexicographically_le(left, right, rest)
    ).otherwise(left[field] < right[field])
