"""Sessionisation of a user's ordered events into visits: consecutive page views, each closed by a break event.

A break belongs to the visit it closes and does not count as a page, so consecutive breaks produce an empty visit.
Pages after a user's last break form an open visit, which is excluded from the visit statistics.

Statistics are computed from runs, partial aggregates of ``(pages, visits, sessions)``. A run represents ``visits``
closed visits of ``pages`` pages each or, if ``visits`` is 0, pages of an open visit. Each event starts as its own
run, and the same merge step reduces events to slice summaries and slice summaries to a full history. Each step
scales its task count with the size of the log, so memory per task stays bounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, percentile, when

from clickrank.functions.gaps import is_break, is_session
from clickrank.operators.bounded import repartition_by_row_count
from clickrank.operators.events import drop_anonymous_events
from clickrank.operators.slicing import (
    SlicePlan,
    plan_slices,
    with_exclusive_prefix_sum,
)
from clickrank.settings import VISIT_GAP_SECS

# Position of a run within its slice: up to the first break, between two breaks, or after the last one.
_HEAD, _INNER, _TAIL = 0, 1, 2
_SUMMARY_ORDER = ("slice", "place")


def with_visit_numbers(
    log: DataFrame,
    order_cols: Sequence[str] = ("seq",),
    gap_secs: float = VISIT_GAP_SECS,
) -> DataFrame:
    """Drop anonymous events and add ``is_break`` and ``visit_no``, the count of the user's preceding breaks."""
    flagged = drop_anonymous_events(log).withColumn(
        "is_break", is_break(col("secs_elapsed"), gap_secs)
    )
    return with_exclusive_prefix_sum(
        flagged, "user_id", order_cols, col("is_break").cast("int"), "visit_no"
    )


def aggregate_visits(log: DataFrame, gap_secs: float = VISIT_GAP_SECS) -> DataFrame:
    """Return one row per visit: ``(user_id, visit_no, first_seq, last_seq, pages, closed)``."""
    return (
        with_visit_numbers(log, gap_secs=gap_secs)
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count_if(~col("is_break")).alias("pages"),
            bool_or("is_break").alias("closed"),
        )
    )


def visit_stats(
    log: DataFrame,
    order_cols: Sequence[str] = ("seq",),
    gap_secs: float = VISIT_GAP_SECS,
    slicing: SlicePlan | None = None,
) -> DataFrame:
    """Return one row per user: ``(user_id, events, sessions, closed_visits, median_pages_per_visit)``."""
    slicing = slicing or plan_slices(log, "user_id", order_cols)
    return visit_stats_from_summaries(
        summarise_slices(log, slicing.number, order_cols, gap_secs, slicing.size),
        slicing.size,
    )


def visit_lengths(
    log: DataFrame,
    order_cols: Sequence[str] = ("seq",),
    gap_secs: float = VISIT_GAP_SECS,
) -> DataFrame:
    """Return partial counts of closed visits as ``(user_id, pages, visits)``; a user and length may repeat."""
    slicing = plan_slices(log, "user_id", order_cols)
    summaries = summarise_slices(
        log, slicing.number, order_cols, gap_secs, slicing.size
    )
    runs = _merge_open_runs(summaries, ["user_id"], _SUMMARY_ORDER, slicing.size)
    return runs.filter(col("visits") > 0).select("user_id", "pages", "visits")


def summarise_slices(
    log: DataFrame,
    slice_no: Column,
    order_cols: Sequence[str] = ("seq",),
    gap_secs: float = VISIT_GAP_SECS,
    row_count: int = 0,
) -> DataFrame:
    """Reduce each slice of a user's events to its head and tail runs and a histogram of the visits between them.

    ``slice_no`` must be non-decreasing in event order per user. The result has one run per
    ``(user_id, slice, place, pages)``, and a slice of n events yields at most about sqrt(2n) runs.
    """
    gap = col("secs_elapsed")
    break_flag = is_break(gap, gap_secs).cast("int")
    runs = drop_anonymous_events(log).select(
        "user_id",
        *order_cols,
        slice_no.alias("slice"),
        (1 - break_flag).alias("pages"),
        break_flag.alias("visits"),
        is_session(gap, gap_secs).cast("int").alias("sessions"),
    )
    return _summarise_runs(runs, order_cols, row_count)


def compact_summaries(summaries: DataFrame) -> DataFrame:
    """Compact stored slice summaries into a bounded number of slices per user."""
    coarse_slicing = plan_slices(summaries, "user_id", ["slice"])
    renumbered = summaries.withColumns(
        {"fine": col("slice"), "slice": coarse_slicing.number}
    )
    return _summarise_runs(renumbered, ["fine", "place"], coarse_slicing.size)


def visit_stats_from_summaries(summaries: DataFrame, row_count: int = 0) -> DataFrame:
    """Compute the output of :func:`visit_stats` from each user's complete set of slice summaries."""
    pages, visits = col("pages"), col("visits")
    return (
        _merge_open_runs(summaries, ["user_id"], _SUMMARY_ORDER, row_count)
        .groupBy("user_id")
        .agg(
            F.sum(when(visits > 0, (pages + 1) * visits).otherwise(pages)).alias(
                "events"
            ),
            F.sum("sessions").alias("sessions"),
            F.sum(visits).alias("closed_visits"),
            percentile(pages, 0.5, visits).alias("median_pages_per_visit"),
        )
    )


def _summarise_runs(
    runs: DataFrame, order_cols: Sequence[str], row_count: int
) -> DataFrame:
    run_position = (
        when(col("visits") == 0, _TAIL)
        .when(col("run_no") == 0, _HEAD)
        .otherwise(_INNER)
    )
    return (
        _merge_open_runs(runs, ["user_id", "slice"], order_cols, row_count)
        .groupBy("user_id", "slice", run_position.alias("place"), "pages")
        .agg(F.sum("visits").alias("visits"), F.sum("sessions").alias("sessions"))
    )


def _merge_open_runs(
    runs: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Merge each group's open runs into the next closed run, and number the merged runs."""
    closed_flag = (col("visits") > 0).cast("int")
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        repartition_by_row_count(runs, group_cols, row_count)
        .withColumn("run_no", F.sum(closed_flag).over(window) - closed_flag)
        .groupBy(*group_cols, "run_no")
        .agg(*(F.sum(name).alias(name) for name in ("pages", "visits", "sessions")))
    )
