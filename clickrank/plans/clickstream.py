"""Event log jobs: cleaning, sessionisation, action counts and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from clickrank.functions.values import nan_to_null
from clickrank.operators.activity import build_action_maps, fit_actions
from clickrank.operators.consolidate import deduplicate_rows
from clickrank.operators.events import action_counts, cleaned_events, recode_events
from clickrank.operators.manifest import Manifest
from clickrank.operators.matrix import SparseMatrix
from clickrank.operators.visits import aggregate_visits, with_visit_numbers, visit_stats
from clickrank.settings import VISIT_GAP_SECS
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop anonymous events, map action aliases to canonical names and convert gaps to minutes."""
    tables = Tables(spark, data_dir)
    return cleaned_events(
        tables["session_log"].drop("batch_no"), tables["action_aliases"]
    )


def segment_visits(
    spark: SparkSession, data_dir: str, gap_secs: float = VISIT_GAP_SECS
) -> DataFrame:
    """Assign each event a visit number and flag whether it closes that visit."""
    numbered = with_visit_numbers(
        Tables(spark, data_dir)["session_log"], gap_secs=gap_secs
    )
    return numbered.select("seq", "user_id", "visit_no", "is_break")


def visit_table(
    spark: SparkSession, data_dir: str, gap_secs: float = VISIT_GAP_SECS
) -> DataFrame:
    """Return one row per visit with its first and last event, page count and closed flag."""
    return aggregate_visits(Tables(spark, data_dir)["session_log"], gap_secs)


def user_visit_stats(
    spark: SparkSession, data_dir: str, gap_secs: float = VISIT_GAP_SECS
) -> DataFrame:
    """Compute each user's event, session and closed visit counts, and exact median pages per closed visit."""
    return visit_stats(Tables(spark, data_dir)["session_log"], gap_secs=gap_secs)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visit statistics, distinct action count and most frequent action."""
    tables = Tables(spark, data_dir)
    counts = action_counts(
        recode_events(tables["session_log"], tables["action_aliases"])
    )
    top_action = F.min(struct((-col("events")).alias("negated"), "action"))
    action_stats = counts.groupBy("user_id").agg(
        count("*").cast("int").alias("actions"),
        (-top_action["negated"]).alias("top_action_events"),
        top_action["action"].alias("top_action"),
    )
    return visit_stats(tables["session_log"]).join(action_stats, "user_id", "full")


def action_count_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the wide user-by-action count matrix and return its non-zero cells."""
    tables = Tables(spark, data_dir)
    events = recode_events(tables["session_log"], tables["action_aliases"])
    manifest = Manifest.of("action", fit_actions(events))
    counts = SparseMatrix(
        build_action_maps(action_counts(events)).withColumnRenamed("actions", "cells"),
        manifest,
    )
    stored = counts.widen().save(Workspace(spark, work_dir), "action_counts")
    return stored.cells("user_id").toDF("user_id", "action", "events")


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by user, raw action and gap, keeping the earliest ``seq`` and an occurrence count."""
    log = Tables(spark, data_dir)["session_log"].withColumn(
        "secs_elapsed", nan_to_null(col("secs_elapsed"))
    )
    return deduplicate_rows(log, ["user_id", "action", "secs_elapsed"], order="seq")
