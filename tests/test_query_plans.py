"""Tests for physical plans: column pruning, filter pushdown, shuffle counts and absence of Python UDFs."""

import re

import pytest

from clickrank.operators import bounded
from clickrank.operators.activity import summarise_activity
from clickrank.operators.features import training_rows
from clickrank.operators.ranking import rank_scores
from clickrank.operators.slicing import plan_slices
from clickrank.operators.splits import with_folds
from clickrank.operators.visits import with_visit_numbers, visit_stats
from clickrank.plans import clickstream, evaluation, profiling, validation
from clickrank.plans.stages import SCORE, TRAIN, StagedPipeline
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning columns of each shuffle in the plan."""
    keys = re.findall(
        r"Arguments: (?:hashpartitioning\((.*), \d+\)|SinglePartition)", plan
    )
    return [re.sub(r"#\w+", "", key) for key in keys]


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (clickstream.clean_events, 0),
        (clickstream.distinct_events, 1),
        (validation.holdout_split, 0),
        (profiling.approx_action_reach, 1),
        (profiling.user_coverage_check, 2),
        (evaluation.ndcg_per_user, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_shuffle_count(spark, small_data, plan_of, job, count):
    assert len(get_shuffle_keys(plan_of(job(spark, small_data)))) == count


def test_visit_stats_prunes_columns_and_shuffles_by_slice(spark, small_data, plan_of):
    plan = plan_of(clickstream.user_visit_stats(spark, small_data))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<seq:bigint,user_id:string,secs_elapsed:double>"
    ]
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert get_shuffle_keys(plan) == ["user_id, slice", "user_id"]


def test_feature_plan_avoids_python_udfs_and_reuses_partitioning_for_joins(
    spark, small_data, plan_of
):
    tables = Tables(spark, small_data)
    activity = summarise_activity(tables["session_log"], tables["action_aliases"])
    plan = plan_of(training_rows(tables["train_users"], activity.rows))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert sorted(get_shuffle_keys(plan)) == [
        "id",
        "user_id",
        "user_id",
        "user_id, action",
        "user_id, slice",
    ]


def test_partition_count_scales_with_log_size_without_changing_results(
    spark, small_data, plan_of, monkeypatch
):
    tables = Tables(spark, small_data)
    log_df = tables["session_log"]
    aliases_df = tables["action_aliases"]
    expected_activity = summarise_activity(log_df, aliases_df).rows.collect()
    expected_visit_numbers = dict(
        with_visit_numbers(log_df).select("seq", "visit_no").collect()
    )
    monkeypatch.setattr(bounded, "ROWS_PER_TASK", log_df.count() // 20 + 1)
    activity_df = summarise_activity(log_df, aliases_df).rows
    visits_df = with_visit_numbers(log_df)
    assert sorted(
        re.findall(r"hashpartitioning\(.*, (\d+)\)", plan_of(activity_df))
    ) == ["20", "20", "20", "20"]
    assert re.search(
        r"hashpartitioning\(user_id#\d+, _slice#\d+, 20\)", plan_of(visits_df)
    )
    assert sorted(activity_df.collect()) == sorted(expected_activity)
    assert dict(visits_df.select("seq", "visit_no").collect()) == expected_visit_numbers


def test_large_unskewed_log_keeps_full_partition_count(spark, plan_of, monkeypatch):
    monkeypatch.setattr(bounded, "ROWS_PER_TASK", 100)
    log_df = spark.range(2000).selectExpr(
        "id AS seq", "string(id % 1000) AS user_id", "1500d AS secs_elapsed"
    )
    assert re.findall(
        r"hashpartitioning\(.*, (\d+)\)", plan_of(visit_stats(log_df))
    ) == ["20", "20"]


def test_skewed_key_is_split_into_task_sized_slices(spark, monkeypatch):
    monkeypatch.setattr(bounded, "ROWS_PER_TASK", 100)
    log_df = spark.range(20_000).selectExpr("id AS seq", "'robot' AS user_id")
    slice_sizes_df = log_df.groupBy(
        plan_slices(log_df, "user_id", ["seq"]).number
    ).count()
    assert max(size for _, size in slice_sizes_df.collect()) < 300


def test_stored_activity_join_parallelism_scales_with_log_size(
    spark, small_data, tmp_path, monkeypatch
):
    pipeline = StagedPipeline(
        Tables(spark, small_data), Workspace(spark, str(tmp_path))
    )
    monkeypatch.setattr(
        bounded, "ROWS_PER_TASK", pipeline.tables["session_log"].count() // 20 + 1
    )
    pipeline.run([TRAIN, SCORE])
    assert min(len(pipeline.rows(stage).inputFiles()) for stage in (TRAIN, SCORE)) > 12


def test_top_k_applies_partial_limit_before_shuffle(spark, small_data, plan_of):
    plan = plan_of(
        rank_scores(Tables(spark, small_data)["outside_scores"], ["model", "id"])
    )
    assert "row_number(), 5, Partial" in plan


def test_fold_assignment_uses_smaller_partitions_than_event_processing(
    spark, plan_of, monkeypatch
):
    users_df = spark.range(600).selectExpr(
        "id AS seq", "string(id) AS id", "string(id % 2) AS label"
    )
    expected = sorted(with_folds(users_df).collect())
    monkeypatch.setattr(bounded, "ROWS_PER_TASK", 300)
    folds_df = with_folds(users_df)
    assert re.search(
        r"hashpartitioning\(label#\d+, _slice#\d+, 20\)", plan_of(folds_df)
    )
    assert sorted(folds_df.collect()) == expected
