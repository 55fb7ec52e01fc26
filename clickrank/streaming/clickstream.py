"""Streaming jobs over the event log. Batches may arrive out of order, and late events are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftright

from clickrank.operators.bounded import broadcast_if_small
from clickrank.operators.events import (
    cleaned_events,
    recode_events,
    drop_anonymous_events,
)
from clickrank.operators.slicing import MAX_SLICES, filter_by_keys
from clickrank.operators.visits import (
    compact_summaries,
    visit_stats_from_summaries,
    summarise_slices,
)
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace, materialise
from clickrank.streaming.runner import (
    run_available_now,
    run_foreach_batch,
    stream_table,
)

# A slice spans 2^24 values of ``seq``. Since ``seq`` is unique, this also bounds the events per slice.
SLICE_BITS = 24
# Slices are assigned round-robin to this many storage partitions.
_GAP_PARTS = 4096


def stream_clean_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean the log in micro-batches, appending each event to a stored table exactly once."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    return append_clean_events(
        stream_table(tables, "session_log", workspace),
        tables["action_aliases"],
        workspace,
    )


def stream_action_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the event count and latest ``seq`` for each user and action."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    return maintain_action_counts(
        stream_table(tables, "session_log", workspace),
        tables["action_aliases"],
        workspace,
    )


def stream_visit_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each user's session count and median pages per visit, even when late events split earlier visits."""
    workspace = Workspace(spark, work_dir)
    return maintain_visit_stats(
        stream_table(Tables(spark, data_dir), "session_log", workspace), workspace
    )


def append_clean_events(
    log: DataFrame, aliases: DataFrame, workspace: Workspace
) -> DataFrame:
    """Process all available events and return the cleaned table. Spark's file sink commits each micro-batch once."""
    events = cleaned_events(log, aliases)
    path = workspace.path("clean_events")
    run_available_now(
        events.writeStream.format("parquet").option("path", path),
        workspace,
        "clean_events",
    )
    return workspace.spark.read.schema(events.schema).parquet(path)


def maintain_action_counts(
    log: DataFrame, aliases: DataFrame, workspace: Workspace
) -> DataFrame:
    """Process all available events and return the counts. The state store holds the totals; changes are upserted."""
    table = workspace.table("running_action_counts", key=["user_id", "action"])
    totals = (
        recode_events(log, aliases)
        .groupBy("user_id", "action")
        .agg(count("*").alias("events"), F.max("seq").alias("last_seq"))
    )
    run_foreach_batch(
        totals,
        lambda batch_df, _: table.upsert(batch_df),
        workspace,
        "running_action_counts",
        "update",
    )
    return table.read()


def maintain_visit_stats(
    log: DataFrame, workspace: Workspace, slice_bits: int = SLICE_BITS
) -> DataFrame:
    """Process all available events and return the visit statistics.

    A late event can split any earlier visit, so gaps are stored in a table rather than in per-user state, which bot
    traffic would overflow. Each micro-batch reads and sorts only the affected slices and reuses the other summaries.
    """
    gaps = workspace.table("visit_gaps")
    summaries = workspace.table("visit_slices", key=["user_id", "slice"])
    stats = workspace.table("visit_stats", key=["user_id"])
    partition_col = pmod("slice", lit(_GAP_PARTS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        gaps.append_in_parts(batch_df, partition_col, batch_id)
        batch_keys = materialise(batch_df.select(*summaries.key).distinct())
        gaps_df = gaps.read_parts(
            [row[0] for row in batch_keys.select(partition_col).distinct().collect()],
            batch_df.schema,
        )
        affected_gaps = gaps_df.join(
            broadcast_if_small(batch_keys), summaries.key, "left_semi"
        )
        summaries.upsert(summarise_slices(affected_gaps, col("slice")))
        affected_users = materialise(batch_keys.select("user_id").distinct())
        user_summaries = materialise(
            summaries.read(lambda df: filter_by_keys(df, affected_users, "user_id"))
        )
        if _max_slices_per_user(user_summaries) > MAX_SLICES:
            user_summaries = compact_summaries(user_summaries)
        stats.upsert(visit_stats_from_summaries(user_summaries))

    sliced = drop_anonymous_events(log).select(
        "user_id", shiftright("seq", slice_bits).alias("slice"), "seq", "secs_elapsed"
    )
    run_foreach_batch(sliced, process_batch, workspace, "visit_stats")
    return stats.read()


def _max_slices_per_user(summaries: DataFrame) -> int:
    """Return an upper bound on the number of slices per user."""
    min_slice, max_slice = summaries.agg(F.min("slice"), F.max("slice")).first()
    return 0 if min_slice is None else max_slice - min_slice + 1
