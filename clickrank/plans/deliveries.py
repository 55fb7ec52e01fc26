"""Jobs for a log delivered in numbered batches, where users can span batches and events can arrive late."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    lit,
    map_concat,
    map_from_entries,
    struct,
    when,
)

from clickrank.functions.gaps import is_session
from clickrank.operators.activity import fit_actions
from clickrank.operators.bounded import lookup_join
from clickrank.operators.consolidate import (
    collect_map,
    merge_partial_counts,
    repartition_and_group,
    find_duplicate_keys,
    require_one_row_per_key,
    rows_with_duplicate_key,
    rows_with_unique_key,
)
from clickrank.operators.events import (
    action_counts,
    get_latest_batch_id,
    recode_events,
    drop_anonymous_events,
)
from clickrank.operators.manifest import ACTION_PREFIX, Manifest
from clickrank.operators.matrix import SparseMatrix, WideMatrix
from clickrank.operators.slicing import filter_by_keys
from clickrank.operators.visits import visit_stats
from clickrank.sources.stored import StoredTable
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace, materialise


def split_users_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events per user and batch, flagging rows that need merging or arrived out of order."""
    user_window = Window.partitionBy("user_id").orderBy("batch_no")
    batch_count = count("*").over(
        user_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    prev_max_seq = F.max("last_seq").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _user_batch_stats(Tables(spark, data_dir)["session_log"]).withColumns(
        {
            "needs_merge": batch_count > 1,
            "out_of_order": coalesce(col("first_seq") < prev_max_seq, lit(False)),
        }
    )


def recurring_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users that appear in more than one batch, with their batch counts."""
    partials = _user_batch_stats(Tables(spark, data_dir)["session_log"])
    return find_duplicate_keys(partials, "user_id").withColumnRenamed(
        "copies", "batches"
    )


def partials_to_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-batch partial aggregates of users whose history spans multiple batches."""
    return rows_with_duplicate_key(
        materialise(_user_batch_stats(Tables(spark, data_dir)["session_log"])),
        "user_id",
    )


def complete_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-batch aggregates of users whose entire history is in a single batch."""
    return rows_with_unique_key(
        materialise(_user_batch_stats(Tables(spark, data_dir)["session_log"])),
        "user_id",
    )


def merge_activity_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each batch's per-user counts, merge them by feature name, and return the merged cells.

    Partial aggregates store features in a map, so batches with different actions share one write and one read.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    events = recode_events(tables["session_log"], tables["action_aliases"])
    partials = workspace.table("partial_activity").replace(
        _partial_activity(events), partitionBy="batch_no"
    )
    merged = workspace.table("merged_activity").replace(
        merge_partial_counts(partials, "user_id")
    )
    require_one_row_per_key(merged, partials, "user_id")
    return merged.select(
        "user_id",
        explode("cells").alias("feature", "value"),
        col("partials").alias("batches"),
    )


def conform_to_manifest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Conform the latest batch's action counts to the schema defined by the earlier batches.

    Returns the stored non-zero cells, plus each user's count of events with unknown actions at position -1.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    latest_batch = get_latest_batch_id(tables["session_log"])
    events = recode_events(tables["session_log"], tables["action_aliases"])
    history = events.filter(col("batch_no") < latest_batch)
    incoming = events.filter(col("batch_no") == latest_batch)
    manifest_table = workspace.table("delivery_counts_manifest")
    Manifest.of("action", fit_actions(history)).save(manifest_table)

    manifest = Manifest.load(manifest_table)
    known_actions = manifest.to_frame(spark).select(
        col("feature").alias("action"), lit(True).alias("is_known")
    )
    is_known = col("is_known").isNotNull()
    user_counts = materialise(
        lookup_join(action_counts(incoming), known_actions, "action", "left")
        .groupBy("user_id")
        .agg(
            map_from_entries(
                collect_list(when(is_known, struct("action", "events")))
            ).alias("cells"),
            F.sum(when(~is_known, col("events"))).alias("dropped"),
        )
    )
    conformed = SparseMatrix(user_counts.drop("dropped"), manifest).widen()
    stored = WideMatrix(
        workspace.table("delivery_counts").replace(conformed.rows), manifest
    )
    dropped = user_counts.dropna(subset="dropped").select(
        "user_id", lit(-1), lit(None).cast("string"), "dropped"
    )
    return (
        stored.numbered_cells("user_id")
        .toDF("user_id", "position", "action", "events")
        .union(dropped)
    )


def upsert_latest_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Initialise user totals from earlier batches, upsert the latest batch, and report each user's change type."""
    tables = Tables(spark, data_dir)
    log = tables["session_log"]
    aliases = tables["action_aliases"]
    latest_batch = get_latest_batch_id(log)
    table = Workspace(spark, work_dir).table("user_totals", key=["user_id"])
    if not table.exists():
        table.replace(user_totals(log.filter(col("batch_no") < latest_batch), aliases))
    upsert_batches(table, log, aliases)
    change_type = (
        when(col("first_batch") == latest_batch, "inserted")
        .when(col("last_batch") == latest_batch, "updated")
        .otherwise("unchanged")
    )
    return table.read().select(
        "user_id",
        change_type.alias("change"),
        "events",
        "actions",
        "sessions",
        "median_pages_per_visit",
    )


def upsert_batches(table: StoredTable, log: DataFrame, aliases: DataFrame) -> None:
    """Upsert unprocessed batches into a table of :func:`user_totals`, writing only the affected users.

    The last processed batch is reprocessed because more of its rows may have arrived since. A late event can split
    an existing visit, so affected users are recomputed from their full history.
    """
    high_watermark = table.read().agg(F.max("last_batch")).first()[0]
    pending_events = (
        log if high_watermark is None else log.filter(col("batch_no") >= high_watermark)
    )
    affected_users = materialise(
        drop_anonymous_events(pending_events).select("user_id").distinct()
    )
    table.upsert(user_totals(filter_by_keys(log, affected_users, "user_id"), aliases))


def user_totals(log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute each user's visit statistics, distinct action count, and first and last batch."""
    batch_range_aggs = [
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    ]
    action_stats = (
        recode_events(log, aliases)
        .withColumns({"first_batch": col("batch_no"), "last_batch": col("batch_no")})
        .groupBy("user_id", "action")
        .agg(*batch_range_aggs)
        .groupBy("user_id")
        .agg(count("*").alias("actions"), *batch_range_aggs)
    )
    return (
        visit_stats(log)
        .fillna(0, "median_pages_per_visit")
        .join(action_stats, "user_id")
    )


def _user_batch_stats(log: DataFrame) -> DataFrame:
    return (
        drop_anonymous_events(log)
        .groupBy("user_id", "batch_no")
        .agg(
            count("*").alias("events"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def _partial_activity(events: DataFrame) -> DataFrame:
    """Return ``(batch_no, user_id, cells)`` with the additive features: action counts and sessions (even if 0)."""
    counts = events.groupBy("batch_no", "user_id", "action").agg(
        count("*").alias("events"),
        count_if(is_session(col("secs_elapsed"))).alias("sessions"),
    )
    action_map = collect_map(concat(lit(ACTION_PREFIX), "action"), "events")
    feature_map = map_concat(action_map, create_map(lit("sessions"), F.sum("sessions")))
    return repartition_and_group(counts, "batch_no", "user_id").agg(
        feature_map.alias("cells")
    )
