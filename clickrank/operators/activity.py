"""Aggregation of the clickstream into one summary row per user."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickrank.concurrency import run_concurrently
from clickrank.operators.bounded import collect_at_most, exceeds_parallelism
from clickrank.operators.consolidate import collect_map, repartition_and_group
from clickrank.operators.events import action_counts, recode_events
from clickrank.operators.slicing import plan_slices
from clickrank.operators.visits import visit_stats

# Every action becomes a feature, so a log with more distinct actions than this needs a coarser recode table.
MAX_ACTIONS = 100_000


@dataclass(frozen=True)
class Activity:
    """Per-user ``rows`` (``visit_stats`` columns plus an ``actions`` count map) and the sorted distinct actions."""

    rows: DataFrame
    actions: tuple[str, ...]


def fit_actions(events: DataFrame) -> tuple[str, ...]:
    """Return the distinct actions in ``events``, sorted by code point."""
    action_rows = collect_at_most(
        events.select("action").distinct(), MAX_ACTIONS, "distinct actions"
    )
    return tuple(sorted(row.action for row in action_rows))


def build_action_maps(counts: DataFrame, by_user: bool = False) -> DataFrame:
    """``(user_id, actions)`` from ``action_counts``, which may already be partitioned ``by_user``.

    Run :func:`fit_actions` first: its check bounds each map.
    """
    grouped = (
        counts.groupBy("user_id")
        if by_user
        else repartition_and_group(counts, "user_id")
    )
    return grouped.agg(collect_map("action", "events").alias("actions"))


def summarise_activity(
    log: DataFrame, aliases: DataFrame, order: Sequence[str] = ("seq",)
) -> Activity:
    """Join each user's visit statistics and action counts.

    Both sides cover the same users and are already partitioned by user, so the join drops no rows and adds no shuffle.
    """
    events = recode_events(log, aliases)
    actions, slice_plan = run_concurrently(
        log.sparkSession,
        lambda: fit_actions(events),
        lambda: plan_slices(log, "user_id", order),
    )
    action_maps = build_action_maps(
        action_counts(events, slice_plan),
        by_user=exceeds_parallelism(log.sparkSession, slice_plan.size),
    )
    return Activity(
        visit_stats(log, order, slicing=slice_plan).join(
            action_maps.hint("merge"), "user_id"
        ),
        actions,
    )
