"""Jobs that ingest raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from clickrank.operators.activity import Activity, summarise_activity
from clickrank.operators.bounded import create_local_df
from clickrank.operators.consolidate import top_k_per_group, require_one_row_per_key
from clickrank.operators.events import default_aliases
from clickrank.operators.features import scoring_rows, training_rows
from clickrank.operators.manifest import event_manifest, profile_manifest
from clickrank.operators.matrix import SparseMatrix
from clickrank.operators.users import union_train_and_score
from clickrank.settings import LABEL_COLUMN
from clickrank.sources.csv_files import (
    EVENTS,
    FILE_ORDER,
    LABELLED,
    UNLABELLED,
    IngestResult,
    ingest_events,
    ingest_users,
    read_lines,
    with_sequence,
)
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace, materialise


def ingest_session_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load clickstream files into a typed event table, quarantine malformed lines and report each line's status."""
    target = Workspace(spark, work_dir).table("event_lines")
    return ingest_events(Tables(spark, data_dir)["session_files"], target).report()


def ingest_user_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load users into labelled and unlabelled tables, quarantine malformed lines and report each line's status."""
    target = Workspace(spark, work_dir).table("user_lines")
    return ingest_users(Tables(spark, data_dir)["user_files"], target).report()


def import_csv_files(
    spark: SparkSession,
    data_dir: str,
    events_csv: str,
    users_csv: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Import CSV files into a new data directory as input tables for the other jobs, and return their row counts.

    Each path is a file, a directory or a glob pattern. Users with a destination are treated as labelled, the default
    action aliases are used, and malformed lines are quarantined in the work directory.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    events = ingest_events(
        read_lines(spark, events_csv), workspace.table("event_lines")
    )
    users = ingest_users(read_lines(spark, users_csv), workspace.table("user_lines"))
    train_users, test_users = _deduplicate_and_split_users(users)
    output_tables = {
        "session_log": with_sequence(events.table(EVENTS)),
        "train_users": with_sequence(train_users),
        "test_users": test_users,
        "action_aliases": default_aliases(spark).coalesce(1),
    }
    for name, df in output_tables.items():
        tables.create(name, df)
    row_counts = [(name, tables[name].count()) for name in output_tables]
    row_counts.append(
        ("quarantine", events.quarantine().count() + users.quarantine().count())
    )
    return create_local_df(spark, row_counts, "name string, rows bigint")


def features_from_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write both feature tables from raw files, and return their non-zero cells and every ``sessions`` cell.

    File order is treated as chronological order. A user's first valid line determines their profile and whether
    they belong to the training or scoring set.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    train_users, test_users, summary = load_raw_files(tables, workspace)
    train_users = train_users.withColumn("seq", struct(*FILE_ORDER))
    activity = materialise(summary.rows)
    event_features = event_manifest(summary.actions)
    train = SparseMatrix(
        training_rows(train_users, activity),
        profile_manifest(train_users) + event_features,
    )
    score = SparseMatrix(
        scoring_rows(test_users, activity),
        profile_manifest(test_users) + event_features,
    )
    stored_train = train.widen().save(workspace, "file_features_train")
    stored_score = score.widen().save(workspace, "file_features_score")
    require_one_row_per_key(stored_score.rows, test_users, "id")

    required = ["sessions"]
    cells = union_train_and_score(
        stored_train.cells("id", "label", always=required),
        stored_score.cells("id", always=required),
    )
    return cells.select("id", "side", "label", "feature", "value")


def load_raw_files(
    tables: Tables, workspace: Workspace
) -> tuple[DataFrame, DataFrame, Activity]:
    """Load labelled users, unlabelled users and per-user activity from raw files, quarantining malformed lines."""
    events = ingest_events(
        tables["session_files"], workspace.table("event_lines")
    ).table(EVENTS)
    train_users, test_users = _deduplicate_and_split_users(
        ingest_users(tables["user_files"], workspace.table("user_lines"))
    )
    return (
        train_users,
        test_users,
        summarise_activity(events, tables["action_aliases"], FILE_ORDER),
    )


def _deduplicate_and_split_users(users: IngestResult) -> tuple[DataFrame, DataFrame]:
    """Deduplicate users by id, keeping the first valid line, and split them into labelled and unlabelled sets."""
    valid_users = users.table(LABELLED).unionByName(users.table(UNLABELLED))
    deduplicated = materialise(
        top_k_per_group(valid_users, ["id"], FILE_ORDER).drop("rank")
    )
    return deduplicated.filter(col(LABEL_COLUMN).isNotNull()), deduplicated.filter(
        col(LABEL_COLUMN).isNull()
    )
