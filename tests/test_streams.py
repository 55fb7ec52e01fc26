"""Streaming jobs must produce exact results despite out-of-order rows and failures between write and commit."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickrank.models.saved import NamedModel
from clickrank.operators.activity import summarise_activity
from clickrank.operators.users import scoring_users
from clickrank.sources.stored import StoredTable
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace
from clickrank.streaming import clickstream, new_users, rankings, runner, streams_sql
from tests.comparing import assert_same_table, run_sql
from tests.made_up import generate_edge_case_rows, write_rows, write_tables

# Each case is (job, source table, reference SQL, a table the job writes before committing its checkpoint).
STREAM_CASES = [
    (
        clickstream.stream_action_counts,
        "session_log",
        streams_sql.STREAM_ACTION_COUNTS,
        "running_action_counts",
    ),
    (
        clickstream.stream_visit_stats,
        "session_log",
        streams_sql.STREAM_VISIT_STATS,
        "visit_slices",
    ),
    (
        new_users.stream_score_features,
        "test_users",
        streams_sql.STREAM_SCORE_FEATURES,
        "new_user_features",
    ),
    (
        rankings.stream_top5_rankings,
        "outside_scores",
        streams_sql.STREAM_TOP5_RANKINGS,
        "running_rankings",
    ),
    (
        rankings.stream_ndcg,
        "submitted_guesses",
        streams_sql.STREAM_NDCG,
        "running_hits",
    ),
    (
        rankings.stream_ndcg,
        "submitted_guesses",
        streams_sql.STREAM_NDCG,
        "running_moves",
    ),
]


class IncrementalSource:
    """A data directory in which one table is a file source that receives its rows in three batches."""

    def __init__(self, directory: Path, table: str):
        tables = generate_edge_case_rows()
        self.table, self.rows = table, tables[table]
        self.files = directory / f"{table}.parquet"
        self.data_dir = write_tables(directory, skip=table, **tables)

    def deliver(self, batch_index: int) -> None:
        write_rows(
            self.files / f"{batch_index}.parquet", self.table, self.rows[batch_index::3]
        )


def run_until_written(
    spark, job, data_dir: str, work_dir: str, target_table: str
) -> None:
    """Run a streaming job and inject a failure right after its first write to ``target_table``."""
    original_write = StoredTable._write

    def write_then_fail(self, *args, **kwargs):
        original_write(self, *args, **kwargs)
        if self.path.endswith(target_table):
            raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(StoredTable, "_write", write_then_fail)
        job(spark, data_dir, work_dir)


@pytest.mark.parametrize(
    ("job", "table", "sql", "written"),
    STREAM_CASES,
    ids=[case[3] for case in STREAM_CASES],
)
def test_recovers_from_failure_between_write_and_checkpoint(
    spark, tmp_path, job, table, sql, written
):
    source = IncrementalSource(tmp_path / "data", table)
    work_dir = str(tmp_path / "work")
    source.deliver(0)
    assert_same_table(
        job(spark, source.data_dir, work_dir), run_sql(source.data_dir, sql)
    )
    source.deliver(1)
    run_until_written(spark, job, source.data_dir, work_dir, written)
    source.deliver(2)
    assert_same_table(
        job(spark, source.data_dir, work_dir), run_sql(source.data_dir, sql)
    )


def test_new_users_are_ranked_exactly_once_by_same_model_across_restart(
    spark, tmp_path
):
    source = IncrementalSource(tmp_path / "data", "test_users")
    work_dir = str(tmp_path / "work")
    source.deliver(0)
    run_until_written(
        spark,
        new_users.stream_rank_new_users,
        source.data_dir,
        work_dir,
        "new_user_rankings",
    )
    model = NamedModel.load(Workspace(spark, work_dir))
    source.deliver(1)
    source.deliver(2)
    tables = Tables(spark, source.data_dir)
    activity_df = summarise_activity(
        tables["session_log"], tables["action_aliases"]
    ).rows
    expected = model.rank(scoring_users(tables["test_users"]), activity_df).toArrow()
    assert_same_table(
        new_users.stream_rank_new_users(spark, source.data_dir, work_dir), expected
    )


def test_modified_single_file_source_raises_instead_of_returning_stale_result(
    spark, tmp_path
):
    events = [(seq, "a", "view", 5.0, 1) for seq in range(4)]
    work_dir = str(tmp_path / "work")
    data_dir = write_tables(tmp_path / "data", session_log=events[:2])
    for _ in range(2):
        assert clickstream.stream_action_counts(
            spark, data_dir, work_dir
        ).collect() == [("a", "view", 2, 1)]
    write_rows(tmp_path / "data" / "session_log.parquet", "session_log", events)
    with pytest.raises(runner.SourceChangedError):
        clickstream.stream_action_counts(spark, data_dir, work_dir)


def test_micro_batches_respect_byte_limit(spark, tmp_path, monkeypatch):
    source = IncrementalSource(tmp_path / "data", "session_log")
    workspace = Workspace(spark, str(tmp_path / "work"))
    row_counts = []
    for batch_index in range(3):
        source.deliver(batch_index)
    monkeypatch.setattr(
        runner,
        "MAX_DELIVERY_BYTES",
        max(file.stat().st_size for file in source.files.iterdir()),
    )
    stream = runner.stream_table(
        Tables(spark, source.data_dir), "session_log", workspace, deliveries=1
    )
    runner.run_foreach_batch(
        stream,
        lambda batch_df, _: row_counts.append(batch_df.count()),
        workspace,
        "sizes",
    )
    assert len(row_counts) == 3 and sum(row_counts) == len(source.rows)


def test_small_micro_batch_does_not_read_unaffected_slices(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", skip="session_log")
    work_dir = tmp_path / "work"
    source_dir = tmp_path / "data" / "session_log.parquet"
    next_slice_seq = 1 << clickstream.SLICE_BITS
    write_rows(
        source_dir / "0.parquet",
        "session_log",
        [(seq, "a", "view", 5.0, 1) for seq in (1, 2, next_slice_seq)],
    )
    clickstream.stream_visit_stats(spark, data_dir, str(work_dir))

    # Corrupt the first slice's stored events so that any attempt to read them fails.
    (first_slice_file,) = work_dir.glob("visit_gaps/*/part=0/*.parquet")
    first_slice_file.write_text("corrupted")
    write_rows(
        source_dir / "1.parquet",
        "session_log",
        [(next_slice_seq + 1, "a", "view", 5000.0, 2)],
    )
    assert clickstream.stream_visit_stats(spark, data_dir, str(work_dir)).collect() == [
        ("a", 4, 1, 1, 3.0)
    ]


def test_cleaned_events_are_appended_exactly_once_across_restarts(spark, tmp_path):
    source = IncrementalSource(tmp_path / "data", "session_log")
    work_dir = str(tmp_path / "work")
    for batch_indices in ([0], [], [1, 2]):
        for batch_index in batch_indices:
            source.deliver(batch_index)
        actual_df = clickstream.stream_clean_events(spark, source.data_dir, work_dir)
        assert_same_table(
            actual_df, run_sql(source.data_dir, streams_sql.STREAM_CLEAN_EVENTS)
        )
