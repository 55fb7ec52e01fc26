"""Tests for stored tables, and for the failure recovery and idempotency of batch jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error

from clickrank.operators.bounded import create_local_df
from clickrank.operators.consolidate import RowCountError
from clickrank.plans import stages as stages_module
from clickrank.plans.deliveries import upsert_batches, upsert_latest_batch, user_totals
from clickrank.plans.deliveries_sql import UPSERT_LATEST_BATCH
from clickrank.plans.features import prepare_dataset
from clickrank.plans.features_sql import PREPARE_DATASET
from clickrank.plans.stages import ACTIVITY, PREPARE, SCORE, TRAIN, StagedPipeline
from clickrank.sources import stored
from clickrank.sources.stored import StoredTable
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace, get_checkpoint_dir
from tests.comparing import assert_same_table, run_sql
from tests.made_up import write_rows, write_tables


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "id string, value int")


def failing(rows):
    """Wrap a DataFrame so that any task that evaluates its rows fails."""
    return rows.repartition(1).filter(
        raise_error(concat(lit("made-up failure at "), "id")).isNull()
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["id"])
    table.replace(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3)))
    for _ in range(2):
        table.upsert(make_key_value_df(spark, ("a", 7), ("c", 8), ("c", 9)))
    reloaded_df = StoredTable(spark, str(tmp_path), key=["id"]).read()
    assert sorted(reloaded_df.collect()) == [("a", 7), ("b", 3), ("c", 8), ("c", 9)]


def test_pending_upserts_are_compacted_into_one_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "_MAX_PENDING_WRITES", 2)
    table = StoredTable(spark, str(tmp_path), key=["id"])
    for value, key in enumerate("aba"):
        table.upsert(make_key_value_df(spark, (key, value)))
    assert sorted(spark.read.parquet(table.latest_folder()).collect()) == [
        ("a", 2),
        ("b", 1),
    ]
    assert sorted(table.read().collect()) == [("a", 2), ("b", 1)]


def test_read_with_key_filter_returns_latest_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["id"])
    table.replace(make_key_value_df(spark, ("a", 1), ("b", 2), ("c", 3)))
    table.upsert(make_key_value_df(spark, ("a", 4), ("c", 5)))
    assert sorted(table.read(lambda rows: rows.filter("id < 'c'")).collect()) == [
        ("a", 4),
        ("b", 2),
    ]


def test_vacuum_deletes_only_its_own_superseded_writes(spark, tmp_path):
    previous_run_table = StoredTable(spark, str(tmp_path))
    table = StoredTable(spark, str(tmp_path))
    previous_run_table.replace(make_key_value_df(spark, ("a", 0)))
    previous_run_dir = previous_run_table.latest_folder()
    for value in (1, 2):
        table.replace(make_key_value_df(spark, ("a", value)))
    table.vacuum()
    assert sorted(map(str, tmp_path.iterdir())) == [
        previous_run_dir,
        table.latest_folder(),
    ]
    assert table.read().collect() == [("a", 2)]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(make_key_value_df(spark, ("a", batch_id)), batch_id)
    assert sorted(table.read().collect()) == [("a", 0), ("a", 1)]


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.upsert])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = StoredTable(spark, str(tmp_path), key=["id"])
    table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        write(table, failing(make_key_value_df(spark, ("a", 2))))
    assert table.read().collect() == [("a", 1)]


def test_cluster_session_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_upsert_batches_handles_single_multiple_and_replayed_batches(
    spark, awkward_data, tmp_path
):
    log_df = Tables(spark, awkward_data)["session_log"]
    aliases_df = Tables(spark, awkward_data)["action_aliases"]
    table = StoredTable(spark, str(tmp_path), key=["user_id"])
    table.replace(user_totals(log_df.filter("batch_no = 1"), aliases_df))
    for batch_no in (2, 9, 9):
        upsert_batches(table, log_df.filter(col("batch_no") <= batch_no), aliases_df)
    assert sorted(table.read().collect()) == sorted(
        user_totals(log_df, aliases_df).collect()
    )


def test_rerun_includes_late_arriving_rows_in_latest_batch(spark, tmp_path):
    initial_rows = [(1, "a", "view", 5.0, 1), (2, "a", "view", 5.0, 2)]
    for rows in (
        initial_rows,
        [*initial_rows, (3, "a", "search", None, 2), (4, "b", "view", 5.0, 2)],
    ):
        data_dir = write_tables(tmp_path / "data", session_log=rows)
        actual_df = upsert_latest_batch(spark, data_dir, str(tmp_path / "work"))
        assert_same_table(actual_df, run_sql(data_dir, UPSERT_LATEST_BATCH))


def test_pipeline_resumes_from_failed_stage_after_write_failure(
    spark, awkward_data, tmp_path, monkeypatch
):
    pipeline = StagedPipeline(
        Tables(spark, awkward_data), Workspace(spark, str(tmp_path))
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(stages_module, "scoring_users", failing)
        pipeline.run()
    train_mtimes = get_file_mtimes(tmp_path / TRAIN)

    assert_same_table(
        prepare_dataset(spark, awkward_data, str(tmp_path)),
        run_sql(awkward_data, PREPARE_DATASET),
    )
    assert pipeline.finished() == {ACTIVITY: 1, TRAIN: 1, SCORE: 2, PREPARE: 2}
    assert train_mtimes and get_file_mtimes(tmp_path / TRAIN) == train_mtimes

    for stage, keys in ((TRAIN, ["id", "seq", "label"]), (SCORE, ["id"])):
        table = pipeline.rows(stage).toArrow()
        assert table.column_names == [*keys, *pipeline.manifest(stage).columns.values()]
        assert not any(column.null_count for column in table.columns)


def test_score_stage_rejects_row_count_mismatch(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        stages_module,
        "scoring_users",
        lambda users_with_duplicates: users_with_duplicates,
    )
    pipeline = StagedPipeline(
        Tables(spark, awkward_data), Workspace(spark, str(tmp_path))
    )
    with pytest.raises(RowCountError, match="16 rows instead of 1"):
        pipeline.run([SCORE])
    assert SCORE not in pipeline.finished()


def test_changed_input_rebuilds_only_downstream_stages(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        session_log=[(1, "a", "view", 5.0, 1)],
        test_users=[{"id": "a"}],
    )
    pipeline = StagedPipeline(
        Tables(spark, data_dir), Workspace(spark, str(tmp_path / "work"))
    )
    pipeline.run([SCORE])
    write_rows(
        tmp_path / "data" / "test_users.parquet",
        "test_users",
        [{"id": "a"}, {"id": "b"}],
    )
    assert pipeline.finished() == {ACTIVITY: 1}
    pipeline.run([SCORE])
    assert (
        pipeline.finished() == {ACTIVITY: 1, SCORE: 2}
        and pipeline.rows(SCORE).count() == 2
    )
